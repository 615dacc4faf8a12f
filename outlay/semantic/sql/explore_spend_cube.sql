-- The ten invoice measures for every subset of area, category and year.
SELECT grouping(area_interna, category, fecha_year)::INT AS rolled_up,
       area_interna, category, fecha_year, count(*) AS invoice_count,
       count(DISTINCT id_proveedor) AS supplier_count,
       sum(monto_usd)::DECIMAL(28,4) AS raw_usd_spend,
       sum(monto_homogeneo_usd) AS homogeneous_usd_spend, avg(monto_usd) AS avg_invoice_usd,
       avg(monto_homogeneo_usd) AS avg_invoice_homogeneo, max(monto_usd) AS max_invoice_usd,
       count(*) FILTER (monto_usd > 15000) AS invoices_sobre_15k,
       invoices_sobre_15k / invoice_count AS pct_sobre_15k,
       round(homogeneous_usd_spend - raw_usd_spend, 2) + 0 AS gap_nominal_vs_homogeneo
FROM (SELECT *, year(fecha)::INT AS fecha_year FROM fact_invoices)
GROUP BY CUBE (area_interna, category, fecha_year)
HAVING count(*) > 0
