-- The last-emitted event of each invoice that the feed names.
SELECT *, count(*) OVER (PARTITION BY id_factura) AS event_count
FROM feed_events
WHERE id_factura <> ''
QUALIFY row_number() OVER (PARTITION BY id_factura ORDER BY emitido_ts DESC, id_evento DESC) = 1
