-- The difference between all alerts before the feed and all alerts after it.
WITH sides AS (
    SELECT *, true AS fresh FROM invoice_feed_merge
    UNION ALL BY NAME
    SELECT *, false AS fresh FROM stage_invoices
), alerts AS (
    SELECT fresh, id_factura AS anchor_invoice, id_proveedor, area_interna, fecha_parsed,
           min(fecha_parsed) OVER week AS since, count(*) OVER week AS members,
           (sum(monto_usd) OVER week)::DECIMAL(28,4) AS total,
           CASE WHEN total > 50000 THEN 'CRÍTICO'
                WHEN total > 30000 THEN 'ALTO' ELSE 'MEDIO' END AS severity
    FROM sides
    WHERE fk_valido AND monto_positivo AND fecha_ok AND area_interna IS NOT NULL
    WINDOW week AS (PARTITION BY fresh, id_proveedor, area_interna ORDER BY fecha_parsed
                    RANGE INTERVAL 6 DAYS PRECEDING)
    QUALIFY total > 15000
)
SELECT anchor_invoice,
       CASE WHEN o.total IS NULL THEN 'NEW' WHEN n.total IS NULL THEN 'CLEARED'
            ELSE 'CHANGED' END AS change,
       coalesce(n.id_proveedor, o.id_proveedor) AS id_proveedor,
       coalesce(n.area_interna, o.area_interna) AS area_interna,
       coalesce(n.fecha_parsed, o.fecha_parsed) AS anchor_date,
       o.total AS old_total_usd, n.total AS new_total_usd,
       o.severity AS old_severity, n.severity AS new_severity
FROM (SELECT * FROM alerts WHERE NOT fresh) o
FULL JOIN (SELECT * FROM alerts WHERE fresh) n USING (anchor_invoice)
WHERE (o.id_proveedor, o.area_interna, o.fecha_parsed, o.since, o.members, o.total)
      IS DISTINCT FROM (n.id_proveedor, n.area_interna, n.fecha_parsed, n.since, n.members, n.total)
