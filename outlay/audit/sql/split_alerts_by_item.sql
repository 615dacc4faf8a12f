-- Seven-day windows above USD 15,000 per supplier, area and item.
SELECT DISTINCT id_proveedor, area_interna, sku, fecha AS window_end,
       min(fecha) OVER week AS window_start, count(*) OVER week AS window_invoice_count,
       (sum(item_usd) OVER week)::DECIMAL(28,4) AS window_total_usd,
       CASE WHEN window_total_usd > 50000 THEN 'CRÍTICO'
            WHEN window_total_usd > 30000 THEN 'ALTO' ELSE 'MEDIO' END AS severity
FROM invoice_items
WHERE fk_valido AND fecha IS NOT NULL AND area_interna IS NOT NULL AND item_usd > 0
WINDOW week AS (PARTITION BY id_proveedor, area_interna, sku ORDER BY fecha
                RANGE INTERVAL 6 DAYS PRECEDING)
QUALIFY window_total_usd > 15000
