-- Suppliers, areas and the leading supplier per item.
WITH bought AS (
    SELECT *, sum(item_usd) OVER (PARTITION BY sku, id_proveedor) AS supplier_usd
    FROM invoice_items
    WHERE fk_valido AND fecha IS NOT NULL AND item_usd > 0
)
SELECT sku, count(*) AS invoice_count, count(DISTINCT id_proveedor) AS supplier_count,
       count(DISTINCT area_interna) AS area_count, sum(item_usd)::DECIMAL(28,4) AS total_usd,
       first(id_proveedor ORDER BY supplier_usd DESC, id_proveedor) AS lead_supplier,
       max(supplier_usd)::DOUBLE / total_usd AS lead_share, supplier_count > 20 AS fragmented
FROM bought
GROUP BY sku
