-- Each area's index over the twelve months up to each month in which it bought.
WITH bought AS (
    SELECT * FROM spend_facts
    WHERE fk_valido AND area_interna IS NOT NULL AND monto_homogeneo_usd > 0
), per_supplier AS (
    SELECT ends.area_interna, ends.periodo, id_proveedor, sum(monto_homogeneo_usd) AS spend
    FROM (SELECT DISTINCT area_interna, periodo FROM bought) ends
    JOIN bought ON bought.area_interna = ends.area_interna
        AND bought.periodo > ends.periodo - 100 AND bought.periodo <= ends.periodo
    GROUP BY ALL
), shares AS (
    SELECT *, spend / sum(spend) OVER (PARTITION BY area_interna, periodo) AS part
    FROM per_supplier
)
SELECT area_interna, periodo, count(*) AS supplier_count, sum(spend) AS spend_homogeneo,
       round(10000 * sum(part * part))::BIGINT AS hhi_score, max(part) AS top1_share,
       CASE WHEN hhi_score > 2500 THEN 'RIESGO ALTO' WHEN hhi_score > 1500 THEN 'RIESGO MEDIO'
            ELSE 'BAJO RIESGO' END AS concentration_risk
FROM shares
GROUP BY area_interna, periodo
