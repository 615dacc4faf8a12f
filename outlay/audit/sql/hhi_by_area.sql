-- Each area's Herfindahl-Hirschman index and its leading suppliers.
WITH areas AS (
    SELECT area_interna, any_value(area_total_homogeneo) AS area_total_homogeneo,
           count(*) AS supplier_count, round(sum(hhi_comp))::BIGINT AS hhi_score,
           first(share_homogeneo ORDER BY rank_area) AS top1_share,
           first(supplier_name ORDER BY rank_area) AS top1_supplier,
           first(spend_homogeneo ORDER BY rank_area) AS top1_spend,
           sum(if(is_top5, share_homogeneo, 0)) AS top5_share,
           sum(if(is_top5, spend_homogeneo, 0)) AS top5_spend
    FROM concentration_by_area
    GROUP BY ALL
), grades(above, concentration_risk, hhi_label) AS (
    VALUES (2500, 'RIESGO ALTO', 'Altamente Concentrado'),
           (1500, 'RIESGO MEDIO', 'Moderadamente Concentrado'),
           (-1, 'BAJO RIESGO', 'Competitivo')
)
SELECT * EXCLUDE (above) FROM areas ASOF JOIN grades ON coalesce(hhi_score, 0) > above
