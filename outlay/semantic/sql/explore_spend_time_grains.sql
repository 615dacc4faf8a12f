-- Spend per area at six grains of the invoice date.
WITH bucketed AS (
    SELECT *, unnest(['date', 'week', 'month', 'quarter', 'year', 'month_num']) AS grain,
           unnest([fecha::VARCHAR, (fecha - (isodow(fecha) - 1)::INT)::VARCHAR,
                   strftime(fecha, '%Y-%m-01'), date_trunc('quarter', fecha)::DATE::VARCHAR,
                   strftime(fecha, '%Y-01-01'), strftime(fecha, '%m')]) AS bucket
    FROM fact_invoices
)
SELECT grain, bucket, area_interna, count(*) AS invoice_count,
       count(DISTINCT id_proveedor) AS supplier_count,
       sum(monto_usd)::DECIMAL(28,4) AS raw_usd_spend,
       sum(monto_homogeneo_usd) AS homogeneous_usd_spend
FROM bucketed
GROUP BY ALL
