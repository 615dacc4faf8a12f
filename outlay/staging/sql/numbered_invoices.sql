-- Trimmed invoice rows, numbered within their id in the order that decides which one is kept.
SELECT *, row_number() OVER (
    PARTITION BY id_factura
    ORDER BY id_proveedor NULLS LAST, monto_usd NULLS LAST, area_interna NULLS LAST,
             fecha NULLS LAST, articulos NULLS LAST) AS copy_no
FROM trimmed_invoices
