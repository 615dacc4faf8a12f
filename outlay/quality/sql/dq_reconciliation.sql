-- Raw and staged row counts per source, with the difference explained.
WITH counts(table_name, raw_count, stg_count, missing_key) AS (
    SELECT 'proveedores', count(*), (SELECT count(*) FROM stage_suppliers),
           count(*) FILTER (regexp_full_match(coalesce(id_proveedor, ''), '[\s\x0B\x85\p{Z}]*'))
    FROM proveedores
    UNION ALL
    SELECT 'facturas', count(*), (SELECT count(*) FROM stage_invoices),
           count(*) FILTER (coalesce(id_factura, '') = '')
    FROM trimmed_invoices
    UNION ALL
    SELECT 'ipc', count(*), (SELECT count(*) FROM stage_cpi), count(*) - count(periodo_ipc) FROM ipc
    UNION ALL
    SELECT 'tc', count(*), (SELECT count(*) FROM stage_fx), count(*) - count(periodo) FROM tc
    UNION ALL
    SELECT 'savings_proy', count(*), (SELECT count(*) FROM stage_savings), count(*) - count(rubros)
    FROM savings_proy
)
SELECT *, raw_count - stg_count - missing_key AS repeats FROM counts
