-- Approval decisions with their UTC day and their ceiling as a number.
WITH trimmed AS (
    SELECT id_autorizacion, decidido_ts, estado,
           regexp_replace(COLUMNS('id_factura|monto_autorizado'),
                          '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
    FROM autorizaciones
)
SELECT * EXCLUDE (monto_autorizado), make_timestamp(epoch_us(decidido_ts))::DATE AS decided_on,
       CASE WHEN regexp_full_match(replace(monto_autorizado, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
            THEN TRY_CAST(translate(monto_autorizado, ',.', '.') AS DECIMAL(18,4)) END
           AS ceiling_usd
FROM trimmed
