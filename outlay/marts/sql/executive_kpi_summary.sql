-- Management's monthly figures.
SELECT year, month_num, year_month_label, quarter_label, count(*) AS invoice_count,
       count(DISTINCT id_proveedor) AS supplier_count, count(DISTINCT area_interna) AS area_count,
       sum(monto_usd)::DECIMAL(28,4) AS raw_usd_spend,
       sum(monto_homogeneo_usd) AS homogeneous_usd_spend,
       avg(monto_usd) AS avg_invoice_usd, avg(monto_homogeneo_usd) AS avg_invoice_homogeneo_usd,
       count(*) FILTER (monto_usd > 15000) AS invoices_above_15k,
       (sum(monto_usd) FILTER (monto_usd > 15000))::DECIMAL(28,4) AS spend_above_15k_usd
FROM spend_facts
GROUP BY ALL
