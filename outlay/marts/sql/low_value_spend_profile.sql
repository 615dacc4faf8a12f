-- Invoices per area and amount band.
WITH bands AS (
    SELECT area_interna, band::INT AS band, count(*) AS invoice_count,
           count(DISTINCT id_proveedor) AS supplier_count,
           sum(monto_usd)::DECIMAL(28,4) AS total_usd
    FROM stage_invoices
    JOIN range(1, 17) AS b(band)
        ON monto_usd > 1000 * (band - 1) AND (monto_usd <= 1000 * band OR band = 16)
    WHERE fecha_ok
    GROUP BY ALL
)
SELECT *, total_usd::DOUBLE / sum(total_usd) OVER area AS spend_share,
       (sum(total_usd) OVER (area ORDER BY band))::DOUBLE / sum(total_usd) OVER area
           AS cumulative_share
FROM bands
WINDOW area AS (PARTITION BY area_interna)
