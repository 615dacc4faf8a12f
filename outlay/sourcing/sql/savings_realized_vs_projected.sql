-- Single-item purchases after June 2025 against their mean price in the first half of 2025.
WITH priced AS (
    SELECT category, periodo, monto_homogeneo_usd AS paid,
           avg(paid) FILTER (periodo BETWEEN 202501 AND 202506) OVER (PARTITION BY category, sku)
               AS baseline
    FROM spend_facts
    JOIN invoice_items USING (id_factura)
    WHERE category IS NOT NULL AND monto_homogeneo_usd IS NOT NULL AND item_count = 1
)
SELECT category, count(*) AS invoice_count, sum(baseline) AS baseline_usd, sum(paid) AS actual_usd,
       round(baseline_usd - actual_usd, 2) AS realized_usd,
       baseline_usd * any_value(factibilidad::DOUBLE * (kpi_min + kpi_max) / 2) AS projected_usd,
       realized_usd >= 0.03 * baseline_usd AS target_met,
       realized_usd >= projected_usd AS projection_met
FROM priced
JOIN dim_categories USING (category)
WHERE periodo > 202506 AND baseline IS NOT NULL
GROUP BY category
