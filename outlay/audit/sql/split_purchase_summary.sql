-- Alerts by severity, area and category.
SELECT severity, area_interna, category, count(*) AS alert_count,
       count(DISTINCT id_proveedor) AS suppliers_involved,
       sum(window_total_usd) AS total_alerted_usd, sum(excedente_usd) AS total_excedente_usd,
       avg(bypass_ratio) AS avg_bypass_ratio, max(anchor_date) AS ultima_alerta
FROM split_purchase_alerts
GROUP BY ALL
