-- Chains of alerted windows. A window opens a chain if no earlier one holds any of its invoices.
WITH memberships AS (
    SELECT *, min(window_end) OVER (PARTITION BY id_factura) = window_end AS first_seen
    FROM split_purchase_members
), windows AS (
    SELECT id_proveedor, area_interna, window_end, window_start, alert_count, window_total_usd,
           bool_and(first_seen) AS opens, count(*) FILTER (first_seen) AS new_invoices,
           sum(monto_usd) FILTER (first_seen) AS new_usd
    FROM memberships
    GROUP BY ALL
), chained AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id_proveedor, area_interna ORDER BY window_end)
        AS episode
    FROM windows
)
SELECT id_proveedor, area_interna, min(window_start) AS episode_start,
       max(window_end) AS episode_end, sum(alert_count)::BIGINT AS alert_count,
       sum(new_invoices)::BIGINT AS invoice_count, sum(new_usd)::DECIMAL(28,4) AS total_usd,
       max(window_total_usd) AS peak_window_usd,
       CASE WHEN peak_window_usd > 50000 THEN 'CRÍTICO'
            WHEN peak_window_usd > 30000 THEN 'ALTO' ELSE 'MEDIO' END AS severity
FROM chained
GROUP BY id_proveedor, area_interna, episode
