-- Raw invoice rows that staging drops or flags, with the reasons.
WITH checked AS (
    SELECT n.* EXCLUDE (copy_no),
           CASE WHEN coalesce(n.id_factura, '') = '' THEN 'NO_ID'
                WHEN n.copy_no = 1 THEN concat_ws(',',
                    CASE WHEN NOT s.monto_positivo THEN 'BAD_AMOUNT' END,
                    CASE WHEN NOT s.fecha_ok THEN 'BAD_DATE' END,
                    CASE WHEN NOT s.fk_valido THEN 'UNKNOWN_SUPPLIER' END)
                WHEN [n.id_proveedor, n.monto_usd, n.area_interna, n.fecha, n.articulos]
                     IS NOT DISTINCT FROM
                     [k.id_proveedor, k.monto_usd, k.area_interna, k.fecha, k.articulos]
                THEN 'REPEAT' ELSE 'CONFLICT' END AS reasons
    FROM numbered_invoices n
    LEFT JOIN numbered_invoices k ON k.id_factura = n.id_factura AND k.copy_no = 1
    LEFT JOIN stage_invoices s ON s.id_factura = n.id_factura
)
SELECT * FROM checked WHERE reasons <> ''
