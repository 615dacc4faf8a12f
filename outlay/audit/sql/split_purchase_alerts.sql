-- Invoices whose supplier billed their area above USD 15,000 in the seven days up to their date.
WITH windows AS (
    SELECT *, min(fecha) OVER week AS window_start, count(*) OVER week AS members,
           (sum(monto_usd) OVER week)::DECIMAL(28,4) AS total
    FROM audited_invoices
    WINDOW week AS (PARTITION BY id_proveedor, area_interna ORDER BY fecha
                    RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT md5(id_factura || window_start || fecha) AS alert_id, id_factura AS anchor_invoice,
       id_proveedor, supplier_name, area_interna, category, fecha AS anchor_date, window_start,
       fecha AS window_end, members AS window_invoice_count, total AS window_total_usd,
       monto_usd AS anchor_amount_usd, (total - 15000)::DECIMAL(28,4) AS excedente_usd,
       ((floor(total + 75)::HUGEINT // 150)::DECIMAL(26,0) * 0.01)::DECIMAL(28,2) AS bypass_ratio,
       CASE WHEN total > 50000 THEN 'CRÍTICO'
            WHEN total > 30000 THEN 'ALTO' ELSE 'MEDIO' END AS severity
FROM windows
JOIN dim_suppliers USING (id_proveedor)
WHERE total > 15000
