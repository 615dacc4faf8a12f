-- The fact's months before and after the feed, rebuilt in full.
WITH sides AS (
    SELECT id_factura, periodo, true AS fresh, monto_usd FROM invoice_feed_merge
    UNION ALL
    SELECT id_factura, periodo, false, NULL FROM stage_invoices
)
SELECT periodo, count(*) FILTER (NOT fresh) AS rows_before, count(*) FILTER (fresh) AS rows_after,
       sum(monto_usd)::DECIMAL(28,4) AS total_usd,
       sum(monto_usd::DOUBLE * tc_periodo * deflation_coeff)
           / (SELECT nullif(tc_periodo, 0) FROM dim_time ORDER BY periodo DESC LIMIT 1)
           AS total_homogeneo,
       bool_or(id_factura IN (SELECT id_factura FROM deciding_events)) AS touched
FROM sides
LEFT JOIN dim_time USING (periodo)
GROUP BY periodo
