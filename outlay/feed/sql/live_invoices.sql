-- The deciding events that are no cancellations.
SELECT * FROM deciding_events WHERE operacion <> 'BAJA'
