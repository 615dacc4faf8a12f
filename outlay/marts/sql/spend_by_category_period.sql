-- Spend per category and month.
SELECT category, periodo, year, year_month_label, quarter_label,
       count(*) AS invoice_count, count(DISTINCT id_proveedor) AS supplier_count,
       sum(monto_usd)::DECIMAL(28,4) AS total_usd_nominal,
       sum(monto_homogeneo_usd) AS total_homogeneo_usd, avg(monto_usd) AS avg_invoice_usd
FROM spend_facts
GROUP BY ALL
