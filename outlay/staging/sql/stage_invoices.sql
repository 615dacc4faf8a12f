-- One typed and flagged row per invoice id.
WITH typed AS (
    SELECT id_factura, id_proveedor,
           CASE WHEN regexp_full_match(replace(monto_usd, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
                THEN TRY_CAST(translate(monto_usd, ',.', '.') AS DECIMAL(18,4)) END AS monto_usd,
           area_interna,
           CASE WHEN regexp_full_match(fecha, '\d\d?/\d\d?/\d{4}')
                 AND fecha NOT LIKE '%/0000'
                THEN try_strptime(fecha, '%d/%m/%Y')::DATE END AS fecha_parsed,
           fecha AS fecha_raw, articulos
    FROM numbered_invoices
    WHERE id_factura <> '' AND copy_no = 1
)
SELECT *,
       coalesce(id_proveedor IN (SELECT id_proveedor FROM stage_suppliers), false) AS fk_valido,
       coalesce(monto_usd > 0, false) AS monto_positivo,
       fecha_parsed IS NOT NULL AS fecha_ok,
       year(fecha_parsed) * 100 + month(fecha_parsed) AS periodo
FROM typed
