-- Every version of every invoice: its staged row, then its events in the order of their emission.
WITH versions AS (
    SELECT id_factura, id_proveedor, monto_usd, area_interna, fecha_parsed, articulos
    FROM stage_invoices
    UNION ALL BY NAME
    SELECT id_factura, id_evento, emitido_ts, operacion,
           id_proveedor, monto_usd, area_interna, fecha_parsed, articulos
    FROM feed_events WHERE id_factura <> '' AND operacion <> 'BAJA'
    UNION ALL BY NAME
    SELECT id_factura, id_evento, emitido_ts, operacion
    FROM feed_events WHERE id_factura <> '' AND operacion = 'BAJA'
)
SELECT id_factura, row_number() OVER history AS version_no, id_evento, emitido_ts AS valid_from,
       lead(emitido_ts) OVER history AS valid_to,
       CASE WHEN operacion IS NULL THEN 'LOADED' WHEN operacion = 'BAJA' THEN 'CANCELLED'
            WHEN version_no = 1 OR lag(operacion) OVER history = 'BAJA' THEN 'CREATED'
            ELSE 'CORRECTED' END AS change,
       id_proveedor, monto_usd, area_interna, fecha_parsed, articulos,
       CASE WHEN change = 'CORRECTED' THEN concat_ws(',',
           if(id_proveedor IS DISTINCT FROM lag(id_proveedor) OVER history, 'id_proveedor', NULL),
           if(monto_usd IS DISTINCT FROM lag(monto_usd) OVER history, 'monto_usd', NULL),
           if(area_interna IS DISTINCT FROM lag(area_interna) OVER history, 'area_interna', NULL),
           if(fecha_parsed IS DISTINCT FROM lag(fecha_parsed) OVER history, 'fecha_parsed', NULL),
           if(articulos IS DISTINCT FROM lag(articulos) OVER history, 'articulos', NULL))
       END AS changed_fields
FROM versions
WINDOW history AS (PARTITION BY id_factura ORDER BY emitido_ts NULLS FIRST, id_evento)
