-- The buying areas, numbered in code point order.
SELECT area_interna, row_number() OVER (ORDER BY area_interna) AS area_id
FROM stage_invoices
GROUP BY area_interna
HAVING count(area_interna) > 0
