-- Spend under agreements per category and quarter.
SELECT category, date_trunc('quarter', fecha)::DATE AS quarter_start, count(*) AS invoice_count,
       sum(monto_usd)::DECIMAL(28,4) AS total_usd, count(id_acuerdo) AS agreement_invoices,
       coalesce(sum(monto_usd) FILTER (tipo_compra <> 'SPOT'), 0)::DECIMAL(28,4) AS agreement_usd,
       agreement_usd::DOUBLE / total_usd AS coverage,
       count(DISTINCT id_proveedor) FILTER (tipo_compra = 'SPOT') AS spot_suppliers
FROM purchase_type_tagging
LEFT JOIN dim_suppliers USING (id_proveedor)
WHERE fecha IS NOT NULL AND monto_usd > 0
GROUP BY category, quarter_start
