-- Alert measures by month, severity and province.
SELECT date_trunc('month', anchor_date)::DATE AS anchor_month, severity, provincia,
       count(*) AS alert_count, count(DISTINCT id_proveedor) AS suppliers_involucrados,
       sum(window_total_usd) AS total_alerted_usd, sum(excedente_usd) AS total_excedente_usd,
       avg(bypass_ratio) AS avg_bypass_ratio
FROM split_purchase_alerts
LEFT JOIN dim_suppliers USING (id_proveedor)
GROUP BY ALL
