-- The supplier dimension.
SELECT id_proveedor AS supplier_key,
       * RENAME (nombre AS supplier_name, rubro AS category, rubro_raw AS category_raw)
FROM stage_suppliers
