-- Faults and late bookings among each UTC day's new and corrected invoices.
SELECT event_day, count(*) AS event_count,
       count(*) FILTER (coalesce(id_factura, '') = '') AS missing_ids,
       count(*) FILTER (NOT fk_valido) AS unknown_suppliers,
       count(*) FILTER (NOT monto_positivo) AS bad_amounts,
       count(*) FILTER (NOT fecha_ok) AS bad_dates,
       count(*) FILTER (operacion = 'ALTA' AND event_day > fecha_parsed + 1) AS late_bookings,
       missing_ids > 0 OR unknown_suppliers > 0 OR bad_dates > 0 AS alarm
FROM (SELECT *, make_timestamp(epoch_us(emitido_ts))::DATE AS event_day FROM feed_events)
WHERE operacion <> 'BAJA'
GROUP BY event_day
