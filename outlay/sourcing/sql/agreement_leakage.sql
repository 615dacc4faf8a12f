-- Item spend per area and month, by whether its supplier, another one or nobody had it on offer.
WITH lines AS (
    SELECT area_interna, year(fecha) * 100 + month(fecha) AS periodo, i.sku, item_usd,
           CASE WHEN bool_or(o.id_proveedor = i.id_proveedor) THEN 'covered'
                WHEN count(o.sku) > 0 THEN 'leaked' ELSE 'unlisted' END AS kind
    FROM invoice_items i
    LEFT JOIN agreed_prices o
        ON o.sku = i.sku AND offered_usd > 0 AND fecha BETWEEN first_day AND last_day
    WHERE fecha IS NOT NULL AND item_usd > 0
    GROUP BY id_factura, i.sku, area_interna, fecha, item_usd
)
SELECT area_interna, periodo, count(*) AS line_count,
       count(*) FILTER (kind = 'leaked') AS leaked_lines,
       sum(if(kind = 'covered', item_usd, 0))::DECIMAL(28,4) AS covered_usd,
       sum(if(kind = 'leaked', item_usd, 0))::DECIMAL(28,4) AS leaked_usd,
       sum(if(kind = 'unlisted', item_usd, 0))::DECIMAL(28,4) AS unlisted_usd,
       first(sku ORDER BY sku_usd DESC, sku) FILTER (kind = 'leaked') AS top_leaked_sku
FROM (SELECT *, sum(item_usd) OVER (PARTITION BY area_interna, periodo, sku, kind) AS sku_usd
      FROM lines)
GROUP BY area_interna, periodo
