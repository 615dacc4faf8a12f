-- The fact rows that count as spend.
SELECT * FROM fact_invoices WHERE monto_positivo AND fecha_ok
