-- Invoice months without a rate or an index record.
WITH gaps AS (
    (SELECT 'tc' AS missing_in, periodo FROM stage_invoices
     EXCEPT SELECT 'tc', periodo FROM stage_fx)
    UNION ALL
    (SELECT 'ipc', periodo FROM stage_invoices
     EXCEPT SELECT 'ipc', periodo_ipc FROM stage_cpi)
)
SELECT missing_in, periodo, count(*) AS invoice_count
FROM gaps
JOIN stage_invoices USING (periodo)
GROUP BY ALL
