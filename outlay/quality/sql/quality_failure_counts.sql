-- The failure count and status of each numbered check of the quality report.
WITH failures(check_id, n) AS (
    SELECT list_position(
        ['stage_suppliers', 'stage_invoices', 'stage_cpi', 'stage_fx', 'stage_savings'],
        table_name), 1
    FROM dq_key_uniqueness
    UNION ALL SELECT 6, 1 FROM dq_orphan_suppliers
    UNION ALL SELECT 7, 1 FROM dq_unmatched_savings
    UNION ALL SELECT 8, 1 FROM dq_null_counts
    UNION ALL SELECT 9, bad_amounts FROM dq_amount_and_date_failures
    UNION ALL SELECT 10, 1 FROM dq_savings_rules WHERE bad_feasibility
    UNION ALL SELECT 11, 1 FROM dq_savings_rules WHERE bad_range
    UNION ALL SELECT 12, failed_parses FROM dq_amount_and_date_failures
    UNION ALL SELECT 13, 1 FROM dq_deflator_sanity WHERE status = 'FAIL'
    UNION ALL SELECT if(missing_in = 'tc', 14, 15), 1 FROM dq_period_coverage
    UNION ALL SELECT 16, 1 FROM dq_adjusted_ratio WHERE status = 'WARN'
    UNION ALL SELECT 17, 1 FROM dq_savings_rules WHERE bad_spread
    UNION ALL SELECT 18, supplier_count FROM dq_tax_id_format WHERE cuit_valido IS NOT TRUE
    UNION ALL SELECT 19, 1 FROM dq_category_distribution WHERE NOT canonical
    UNION ALL SELECT 20, 1 FROM dq_reconciliation WHERE raw_count <> stg_count
    UNION ALL SELECT unnest(range(1, 21)), 0
)
SELECT check_id::INT AS check_id, sum(n)::BIGINT AS failing_count,
       if(sum(n) = 0, 'PASS', 'FAIL') AS status
FROM failures
GROUP BY ALL
