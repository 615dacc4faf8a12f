-- Repeated keys in the five staged tables.
WITH staged_keys(table_name, column_name, failing_value) AS (
    SELECT 'stage_suppliers', 'id_proveedor', id_proveedor FROM stage_suppliers
    UNION ALL SELECT 'stage_invoices', 'id_factura', id_factura FROM stage_invoices
    UNION ALL SELECT 'stage_cpi', 'periodo_ipc', periodo_ipc::VARCHAR FROM stage_cpi
    UNION ALL SELECT 'stage_fx', 'periodo', periodo::VARCHAR FROM stage_fx
    UNION ALL SELECT 'stage_savings', 'rubros', rubros FROM stage_savings
)
SELECT *, count(*) AS row_count FROM staged_keys GROUP BY ALL HAVING row_count > 1
