-- The critical invoice fields that hold nulls.
SELECT *
FROM (SELECT count(*)
           - count(COLUMNS('id_factura|id_proveedor|monto_usd|fecha_parsed|area_interna'))
      FROM stage_invoices)
UNPIVOT (null_count FOR field_name IN (COLUMNS(*)))
WHERE null_count > 0
