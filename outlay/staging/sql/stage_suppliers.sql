-- One clean row per supplier id.
WITH trimmed AS (
    SELECT regexp_replace(COLUMNS(*), '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
    FROM proveedores
), kept AS (
    SELECT * FROM trimmed
    WHERE id_proveedor <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id_proveedor
        ORDER BY cuit NULLS LAST, nombre NULLS LAST, provincia NULLS LAST, rubro NULLS LAST) = 1
), titles AS (
    SELECT phrase, coalesce(array_to_string([
        CASE WHEN i = 1 OR regexp_matches(phrase[i - 1], '[\s\x0B\x85\p{Z}[:punct:]]')
             THEN upper(phrase[i]) ELSE lower(phrase[i]) END
        FOR i IN range(1, length(phrase) + 1)], ''), '') AS title
    FROM (SELECT provincia AS phrase FROM kept UNION SELECT rubro FROM kept)
)
SELECT id_proveedor, cuit, nombre, p.title AS provincia,
       CASE upper(rubro) WHEN 'CONSULTORIA' THEN 'Consultoría' WHEN 'LIBRERIA' THEN 'Librería'
            ELSE r.title END AS rubro,
       kept.rubro AS rubro_raw,
       regexp_full_match(cuit, '\d\d-\d{7,8}-\d') AS cuit_valido
FROM kept
LEFT JOIN titles p ON p.phrase = kept.provincia
LEFT JOIN titles r ON r.phrase = kept.rubro
