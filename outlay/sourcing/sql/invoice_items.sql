-- One row per invoice and distinct item. The share is divided in integers to round it exactly.
WITH pieces AS (
    SELECT DISTINCT id_factura,
           regexp_replace(piece, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS sku
    FROM (SELECT id_factura, unnest(string_split(articulos, '|')) AS piece FROM stage_invoices)
), items AS (
    SELECT *, (count(*) OVER (PARTITION BY id_factura))::INT AS item_count
    FROM pieces
    WHERE sku <> ''
)
SELECT items.*,
       ((sign(monto_usd) * (((abs(monto_usd)::DECIMAL(38,4) * 20000)::HUGEINT + item_count)
                            // (2 * item_count)))::DECIMAL(28,0) * 0.0001)::DECIMAL(18,4)
           AS item_usd,
       id_proveedor, area_interna, fecha_parsed AS fecha, fk_valido
FROM items
JOIN stage_invoices USING (id_factura)
