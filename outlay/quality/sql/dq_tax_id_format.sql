-- Suppliers by the form of their tax id.
SELECT cuit_valido, count(*) AS supplier_count,
       ((count(*) * 20000 + total) // (2 * total) * 0.01)::DECIMAL(5,2) AS pct
FROM (SELECT cuit_valido, count(*) OVER () AS total FROM stage_suppliers)
GROUP BY cuit_valido, total
