-- The staged invoices with the feed applied.
SELECT *, NULL::BIGINT AS last_event
FROM stage_invoices
ANTI JOIN deciding_events USING (id_factura)
UNION ALL BY NAME
SELECT * EXCLUDE (emitido_ts, operacion, event_count) RENAME (id_evento AS last_event)
FROM live_invoices
