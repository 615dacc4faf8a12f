-- Taxpayers with several supplier ids.
SELECT tax_number, count(*) AS supplier_count,
       list(id_proveedor ORDER BY id_proveedor) AS supplier_ids
FROM tax_numbers
GROUP BY ALL
HAVING supplier_count > 1
