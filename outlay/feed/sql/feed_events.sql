-- Each distinct event of a known operation, trimmed, typed and flagged like a staged invoice.
WITH trimmed AS (
    SELECT DISTINCT id_evento, emitido_ts, operacion,
           regexp_replace(COLUMNS(* EXCLUDE (id_evento, emitido_ts, operacion)),
                          '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
    FROM facturas_erp
    WHERE operacion IN ('ALTA', 'CAMBIO', 'BAJA')
), typed AS (
    SELECT id_evento, emitido_ts, operacion, id_factura, id_proveedor,
           CASE WHEN regexp_full_match(replace(monto_usd, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
                THEN TRY_CAST(translate(monto_usd, ',.', '.') AS DECIMAL(18,4)) END AS monto_usd,
           area_interna,
           CASE WHEN regexp_full_match(fecha, '\d\d?/\d\d?/\d{4}')
                 AND fecha NOT LIKE '%/0000'
                THEN try_strptime(fecha, '%d/%m/%Y')::DATE END AS fecha_parsed,
           fecha AS fecha_raw, articulos
    FROM trimmed
)
SELECT *, (id_proveedor IN (SELECT id_proveedor FROM stage_suppliers)) IS TRUE AS fk_valido,
       (monto_usd > 0) IS TRUE AS monto_positivo, fecha_parsed IS NOT NULL AS fecha_ok,
       year(fecha_parsed) * 100 + month(fecha_parsed) AS periodo
FROM typed
