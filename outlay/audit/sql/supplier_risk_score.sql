-- Each audited supplier's risk figures and their weighted score.
WITH figures AS (
    SELECT id_proveedor,
           (SELECT count(*) FROM split_purchase_alerts a WHERE a.id_proveedor = c.id_proveedor)
               AS alert_count,
           (SELECT count(*) FROM split_purchase_alerts a
            WHERE a.id_proveedor = c.id_proveedor AND severity = 'CRÍTICO') AS critical_alerts,
           coalesce(max(share_homogeneo), 0) AS max_share,
           coalesce(max(hhi_score) FILTER (is_top1), 0) AS led_area_hhi,
           any_value(factibilidad) AS factibilidad
    FROM concentration_by_area c
    JOIN hhi_by_area USING (area_interna)
    LEFT JOIN dim_categories USING (category)
    GROUP BY id_proveedor
)
SELECT *, 30 * alert_count / (alert_count + 5) + 20 * critical_alerts / (critical_alerts + 2)
          + 25 * least(greatest(max_share, 0), 1) + 15 * least(led_area_hhi / 10000, 1)
          + 10 * least(greatest(1 - coalesce(factibilidad, 0.5), 0), 1) AS risk_score
FROM figures
