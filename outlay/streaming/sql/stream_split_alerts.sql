-- The split-purchase alerts on the feed's live invoices.
WITH windows AS (
    SELECT id_factura AS anchor_invoice, id_proveedor, area_interna, fecha_parsed AS anchor_date,
           min(fecha_parsed) OVER week AS window_start, count(*) OVER week AS window_invoice_count,
           (sum(monto_usd) OVER week)::DECIMAL(28,4) AS window_total_usd
    FROM live_invoices
    WHERE fk_valido AND monto_positivo AND fecha_ok AND area_interna IS NOT NULL
    WINDOW week AS (PARTITION BY id_proveedor, area_interna ORDER BY fecha_parsed
                    RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT anchor_invoice, md5(anchor_invoice || window_start || anchor_date) AS alert_id,
       * EXCLUDE (anchor_invoice),
       CASE WHEN window_total_usd > 50000 THEN 'CRÍTICO'
            WHEN window_total_usd > 30000 THEN 'ALTO' ELSE 'MEDIO' END AS severity
FROM windows
WHERE window_total_usd > 15000
