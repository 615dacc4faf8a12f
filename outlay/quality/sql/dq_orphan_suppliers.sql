-- Supplier ids on invoices that the master lacks.
SELECT id_proveedor AS failing_value, count(*) AS orphaned_invoice_count
FROM stage_invoices
WHERE NOT fk_valido AND id_proveedor IS NOT NULL
GROUP BY ALL
