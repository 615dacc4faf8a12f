-- Monthly spend per area and category beside that of a year earlier.
WITH monthly AS (
    SELECT area_interna, category, periodo, sum(monto_usd)::DECIMAL(28,4) AS total_usd,
           sum(monto_homogeneo_usd) AS total_homogeneo
    FROM spend_facts
    GROUP BY ALL
)
SELECT m.*, p.total_usd AS prior_usd, p.total_homogeneo AS prior_homogeneo,
       m.total_usd::DOUBLE / nullif(prior_usd, 0) AS nominal_ratio,
       m.total_homogeneo / nullif(prior_homogeneo, 0) AS real_ratio
FROM monthly m
LEFT JOIN monthly p
    ON p.area_interna IS NOT DISTINCT FROM m.area_interna
    AND p.category IS NOT DISTINCT FROM m.category AND p.periodo = m.periodo - 100
