-- Suppliers connected by tax number or name, found by brute-force transitive closure.
WITH RECURSIVE traits AS (
    SELECT id_proveedor, 'tax ' || tax_number AS trait FROM tax_numbers
    UNION ALL
    SELECT id_proveedor,
           'name ' || nullif(regexp_replace(lower(nombre), '[^\p{L}\p{Nd}]', '', 'g'), '')
    FROM stage_suppliers
), reach(id_proveedor, other) AS (
    SELECT id_proveedor, id_proveedor FROM stage_suppliers
    UNION
    SELECT reach.id_proveedor, b.id_proveedor
    FROM reach
    JOIN traits a ON a.id_proveedor = reach.other
    JOIN traits b ON b.trait = a.trait
), spend AS (
    SELECT id_proveedor AS other, sum(monto_usd) AS usd
    FROM stage_invoices
    WHERE monto_positivo AND fecha_ok
    GROUP BY ALL
)
SELECT id_proveedor, min(other) AS group_id, count(*) AS group_size,
       coalesce(sum(usd), 0)::DECIMAL(28,4) AS group_usd
FROM reach
LEFT JOIN spend USING (other)
GROUP BY ALL
