-- Spend per month and area of the feed's live invoices.
SELECT periodo, area_interna, count(*) AS invoice_count,
       count(*) FILTER (monto_usd > 15000) AS invoices_above_15k,
       sum(monto_usd)::DECIMAL(28,4) AS raw_usd_spend,
       sum(monto_usd::DOUBLE * tc_periodo * deflation_coeff)
           / (SELECT nullif(tc_periodo, 0) FROM dim_time ORDER BY periodo DESC LIMIT 1)
           AS homogeneous_usd_spend
FROM live_invoices
LEFT JOIN dim_time USING (periodo)
WHERE monto_positivo AND fecha_ok
GROUP BY periodo, area_interna
