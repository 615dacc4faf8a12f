-- The alert load for four window lengths and three limits.
WITH trials AS (
    SELECT *, unnest([10000, 15000, 30000])::BIGINT AS limit_usd
    FROM (SELECT *, unnest([3, 7, 14, 30]) AS window_days FROM audited_invoices)
), checked AS (
    SELECT window_days, limit_usd, id_proveedor, sum(monto_usd) OVER span > limit_usd AS alerts,
           max(monto_usd) OVER span <= limit_usd AS all_small
    FROM trials
    WINDOW span AS (PARTITION BY window_days, limit_usd, id_proveedor, area_interna
                    ORDER BY fecha - DATE '2000-01-01' RANGE window_days - 1 PRECEDING)
), rules AS (
    SELECT *, unnest([10000, 15000, 30000])::BIGINT AS limit_usd
    FROM (SELECT unnest([3, 7, 14, 30]) AS window_days)
)
SELECT window_days, limit_usd, count(*) FILTER (alerts) AS alert_count,
       count(*) FILTER (alerts AND all_small) AS true_split_count,
       count(DISTINCT id_proveedor) FILTER (alerts) AS supplier_count
FROM rules
LEFT JOIN checked USING (window_days, limit_usd)
GROUP BY ALL
