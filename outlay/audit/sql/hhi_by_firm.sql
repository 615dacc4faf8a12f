-- Each area's index by firm, beside its index by supplier id.
WITH firms AS (
    SELECT area_interna, group_id, count(*) AS ids, sum(share_homogeneo) AS part,
           sum(hhi_comp) AS by_id
    FROM concentration_by_area
    JOIN supplier_identity_groups USING (id_proveedor)
    GROUP BY ALL
)
SELECT area_interna, sum(ids)::BIGINT AS supplier_count, count(*) AS firm_count,
       round(sum(by_id))::BIGINT AS hhi_by_id, round(10000 * sum(part * part))::BIGINT AS hhi_score,
       max(part) AS top1_share,
       CASE WHEN hhi_score > 2500 THEN 'RIESGO ALTO' WHEN hhi_score > 1500 THEN 'RIESGO MEDIO'
            ELSE 'BAJO RIESGO' END AS concentration_risk
FROM firms
GROUP BY area_interna
