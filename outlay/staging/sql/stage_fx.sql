-- The typed exchange rates.
WITH trimmed AS (
    SELECT regexp_replace(COLUMNS(*), '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
    FROM tc
    WHERE tc.periodo IS NOT NULL
)
SELECT CASE WHEN regexp_full_match(periodo, '[+-]?\d+')
            THEN TRY_CAST(periodo AS BIGINT) END AS periodo,
       CASE WHEN regexp_full_match(replace(tipo_cambio, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
            THEN TRY_CAST(translate(tipo_cambio, ',.', '.') AS DECIMAL(18,4)) END AS tipo_cambio,
       trimmed.tipo_cambio AS tipo_cambio_raw
FROM trimmed
