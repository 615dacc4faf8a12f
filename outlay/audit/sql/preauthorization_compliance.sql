-- The approval verdict on every dated invoice above USD 10,000.
SELECT i.id_factura, area_interna, fecha_parsed AS fecha, monto_usd, id_autorizacion,
       CASE WHEN NOT EXISTS (SELECT 1 FROM approval_decisions e WHERE e.id_factura = i.id_factura)
                THEN 'NONE'
            WHEN id_autorizacion IS NULL THEN 'LATE'
            WHEN estado IS DISTINCT FROM 'APROBADA' THEN 'NOT_APPROVED'
            WHEN ceiling_usd IS NULL OR ceiling_usd < monto_usd THEN 'EXCEEDED'
            ELSE 'OK' END AS verdict
FROM stage_invoices i
LEFT JOIN approval_decisions d ON d.id_factura = i.id_factura AND decided_on <= fecha_parsed
WHERE fecha_ok AND monto_usd > 10000
QUALIFY row_number() OVER (
    PARTITION BY i.id_factura ORDER BY decidido_ts DESC, id_autorizacion DESC) = 1
