-- Seven-day windows above USD 15,000 that involve several supplier ids of one taxpayer.
WITH taxed AS (
    SELECT * FROM audited_invoices JOIN tax_numbers USING (id_proveedor)
), per_supplier AS (
    SELECT tax_number, area_interna, window_end, id_proveedor,
           count(*) AS invoices, sum(monto_usd) AS usd
    FROM (SELECT DISTINCT tax_number, area_interna, fecha AS window_end FROM taxed)
    JOIN taxed USING (tax_number, area_interna)
    WHERE fecha BETWEEN window_end - 6 AND window_end
    GROUP BY ALL
)
SELECT tax_number, area_interna, window_end, sum(invoices)::BIGINT AS window_invoice_count,
       count(*) AS supplier_count, sum(usd)::DECIMAL(28,4) AS window_total_usd,
       max(usd)::DECIMAL(28,4) AS largest_supplier_usd,
       max(usd) <= 15000 AS missed_by_supplier_rule
FROM per_supplier
GROUP BY ALL
HAVING count(*) >= 2 AND sum(usd) > 15000
