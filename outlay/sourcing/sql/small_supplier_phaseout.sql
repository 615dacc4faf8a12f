-- Suppliers under USD 5,000 in the review year and without an agreement at its end.
WITH review AS (
    SELECT try(make_date(base // 100, base % 100, 1)) AS last_month
    FROM (SELECT max(periodo_ipc) AS base FROM stage_cpi)
)
SELECT id_proveedor, supplier_name, category, sum(monto_usd)::DECIMAL(28,4) AS annual_usd,
       count(*) AS invoice_count, count(DISTINCT area_interna) AS area_count,
       max(fecha_parsed) AS last_invoice
FROM stage_invoices i
JOIN dim_suppliers USING (id_proveedor)
JOIN review ON date_diff('month', fecha_parsed, last_month) BETWEEN 0 AND 11
WHERE monto_positivo AND NOT EXISTS (
    SELECT 1 FROM agreement_terms a
    WHERE a.id_proveedor = i.id_proveedor
      AND last_day(last_month) BETWEEN a.first_day AND a.last_day)
GROUP BY ALL
HAVING sum(monto_usd) < 5000
