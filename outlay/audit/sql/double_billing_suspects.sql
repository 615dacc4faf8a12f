-- Invoices at most six days after another of the same supplier, area and amount.
SELECT id_factura, id_proveedor, area_interna, monto_usd, fecha,
       lag(id_factura) OVER charge AS previous_invoice,
       (fecha - lag(fecha) OVER charge)::INT AS days_apart,
       coalesce(nullif(articulos, '') = lag(articulos) OVER charge, false) AS same_items
FROM audited_invoices
WINDOW charge AS (PARTITION BY id_proveedor, area_interna, monto_usd ORDER BY fecha, id_factura)
QUALIFY days_apart <= 6
