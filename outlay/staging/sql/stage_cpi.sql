-- The typed price index. The deflator is divided in integers to round it exactly.
WITH trimmed AS (
    SELECT regexp_replace(COLUMNS(* EXCLUDE coeficiente),
                          '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'), coeficiente
    FROM ipc
    WHERE ipc.periodo_ipc IS NOT NULL
), typed AS (
    SELECT CASE WHEN regexp_full_match(periodo_ipc, '[+-]?\d+')
                THEN TRY_CAST(periodo_ipc AS BIGINT) END AS periodo_ipc,
           CASE WHEN regexp_full_match(fecha_ipc, '\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d')
                THEN try_strptime(fecha_ipc, '%Y-%m-%d %H:%M:%S') END AS fecha_ipc,
           CASE WHEN regexp_full_match(replace(ipc, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
                THEN TRY_CAST(translate(ipc, ',.', '.') AS DECIMAL(18,4)) END AS ipc,
           CASE WHEN regexp_full_match(replace(ipc_fecha_max, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
                THEN TRY_CAST(translate(ipc_fecha_max, ',.', '.') AS DECIMAL(18,4)) END
               AS ipc_fecha_max,
           CASE WHEN regexp_full_match(fecha_ipc_max, '\d\d?/\d\d?/\d{4}')
                 AND fecha_ipc_max NOT LIKE '%/0000'
                THEN try_strptime(fecha_ipc_max, '%d/%m/%Y')::DATE END AS fecha_ipc_max,
           coeficiente AS coeficiente_raw
    FROM trimmed
), units AS (
    SELECT *, (abs(ipc_fecha_max)::DECIMAL(38,4) * 10000)::HUGEINT AS a,
              nullif((abs(ipc)::DECIMAL(38,4) * 10000)::HUGEINT, 0) AS b
    FROM typed
)
SELECT * EXCLUDE (a, b),
       ((sign(ipc) * sign(ipc_fecha_max) * ((a * 2000000000 + b) // (2 * b)))::DECIMAL(28,0)
        * 0.000000001)::DECIMAL(28,9) AS coeficiente
FROM units
