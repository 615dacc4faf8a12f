-- Invoices without a positive amount or a readable date.
SELECT count(*) AS total_rows, count(*) FILTER (NOT monto_positivo) AS bad_amounts,
       count(*) FILTER (NOT fecha_ok) AS failed_parses,
       ((failed_parses * 20000 + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5,2)
           AS pct_failed
FROM stage_invoices
