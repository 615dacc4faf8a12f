-- The suppliers whose tax number is also another's.
SELECT tax_number, id_proveedor, count(*) OVER (PARTITION BY tax_number) AS supplier_count
FROM tax_numbers
QUALIFY supplier_count > 1
