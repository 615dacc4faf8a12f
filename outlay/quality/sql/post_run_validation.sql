-- The five counts taken after a batch, and the run's verdict.
WITH counts(check_name, value, gating) AS (
    SELECT 'duplicate_invoice_ids', count(*), true
    FROM (SELECT 1 FROM stage_invoices GROUP BY id_factura HAVING count(*) > 1)
    UNION ALL SELECT 'orphan_invoices', count(*), true FROM stage_invoices WHERE NOT fk_valido
    UNION ALL SELECT 'unparsed_dates', count(*), true FROM stage_invoices WHERE NOT fecha_ok
    UNION ALL SELECT 'fact_rows', count(*), false FROM fact_invoices
    UNION ALL SELECT 'split_alerts', count(*), false FROM split_purchase_alerts
)
SELECT *, if(gating AND value > 0, 'WARN', 'OK') AS status,
       bool_and(status = 'OK') OVER () AS run_ok
FROM counts
