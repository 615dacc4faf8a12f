-- Spend per area and month in the dollars of June 2025.
WITH monthly AS (
    SELECT area_interna, periodo, sum(monto_usd)::DECIMAL(28,4) AS total_usd,
           sum(monto_homogeneo_usd) AS usd_current_base
    FROM spend_facts
    GROUP BY ALL
)
SELECT area_interna, monthly.periodo, total_usd,
       total_usd::DOUBLE * own.tc_periodo AS ars_nominal,
       ars_nominal * base.ipc / nullif(own.ipc, 0) AS ars_constant,
       ars_constant / nullif(base.tc_periodo, 0) AS usd_rebased,
       usd_current_base
FROM monthly
LEFT JOIN dim_time own ON own.periodo = monthly.periodo
LEFT JOIN dim_time base ON base.periodo = 202506
