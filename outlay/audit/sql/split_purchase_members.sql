-- Every alerted window with each of its invoices.
WITH windows AS (
    SELECT id_proveedor, area_interna, window_end, window_start, count(*) AS alert_count,
           window_total_usd
    FROM split_purchase_alerts
    GROUP BY ALL
)
SELECT windows.*, id_factura, fecha, monto_usd
FROM windows
JOIN audited_invoices USING (id_proveedor, area_interna)
WHERE fecha BETWEEN window_end - 6 AND window_end
