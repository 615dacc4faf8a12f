-- Mean adjusted over mean nominal amount per month.
SELECT periodo, count(*) AS invoice_count,
       (((sum(monto_usd) * 10000 + 50 * count(*))::HUGEINT // (100 * count(*)))::DECIMAL(20,0)
        * 0.01)::DECIMAL(18,2) AS avg_raw_usd,
       round(avg(monto_homogeneo_usd), 2) AS avg_homogeneo_usd,
       round(avg(monto_homogeneo_usd) / avg(monto_usd), 4) AS ratio,
       if(ratio > 0 AND ratio < 2, 'OK', 'WARN') AS status
FROM fact_invoices
WHERE monto_positivo
GROUP BY periodo
