-- The staged invoices that the split-purchase rule applies to.
SELECT id_factura, id_proveedor, area_interna, fecha_parsed AS fecha, monto_usd, articulos
FROM stage_invoices
WHERE fk_valido AND monto_positivo AND fecha_ok AND area_interna IS NOT NULL
