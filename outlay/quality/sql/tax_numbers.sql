-- The suppliers whose tax id holds a usable tax number.
SELECT id_proveedor, regexp_replace(cuit, '\D', '', 'g') AS tax_number
FROM stage_suppliers
WHERE length(tax_number) IN (10, 11) AND trim(tax_number, '0') <> ''
