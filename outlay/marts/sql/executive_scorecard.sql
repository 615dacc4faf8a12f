-- The headline figures in one row.
WITH best AS (
    SELECT * FROM sourcing_candidates WHERE eligible
    ORDER BY candidate_rank, category NULLS LAST LIMIT 1
)
SELECT count(*) AS invoice_count,
       count(DISTINCT id_proveedor) FILTER (fk_valido) AS active_suppliers,
       sum(monto_usd)::DECIMAL(28,4) AS raw_usd_spend,
       sum(monto_homogeneo_usd) AS homogeneous_usd_spend,
       round(homogeneous_usd_spend - raw_usd_spend, 2) AS inflation_gap_usd,
       (SELECT count(*) FROM split_purchase_alerts) AS alert_count,
       (SELECT count(*) FROM split_purchase_alerts WHERE severity = 'CRÍTICO') AS critical_alerts,
       (SELECT sum(window_total_usd) FROM split_purchase_alerts) AS total_alerted_usd,
       (SELECT category FROM best) AS top_category,
       (SELECT distinct_suppliers FROM best) AS top_category_suppliers,
       (SELECT s.total_base_savings FROM executive_savings_summary s) AS total_base_savings
FROM spend_facts
