-- The typed savings projections; `figures` lists the feasibility and the three percentages.
WITH listed AS (
    SELECT [regexp_replace(field, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
            FOR field IN [rubros, factibilidad, replace(kpi_min, '%', ''),
                          replace(kpi_max, '%', ''), replace(variacion, '%', '')]] AS fields
    FROM savings_proy
    WHERE rubros IS NOT NULL
), typed AS (
    SELECT fields[1] AS phrase,
           [CASE WHEN regexp_full_match(replace(field, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
                 THEN TRY_CAST(translate(field, ',.', '.') AS DECIMAL(18,4)) END
            FOR field IN fields[2:]] AS figures
    FROM listed
)
SELECT coalesce(array_to_string([
           CASE WHEN i = 1 OR regexp_matches(phrase[i - 1], '[\s\x0B\x85\p{Z}[:punct:]]')
                THEN upper(phrase[i]) ELSE lower(phrase[i]) END
           FOR i IN range(1, length(phrase) + 1)], ''), '') AS rubros,
       figures[1] AS factibilidad,
       (figures[2]::DECIMAL(30,4) * 0.01)::DECIMAL(20,6) AS kpi_min,
       (figures[3]::DECIMAL(30,4) * 0.01)::DECIMAL(20,6) AS kpi_max,
       (figures[4]::DECIMAL(30,4) * 0.01)::DECIMAL(20,6) AS variacion,
       CASE WHEN figures[1] = 1 THEN 'Éxito Asegurado'
            WHEN figures[1] >= 0.7 THEN 'Alta Probabilidad'
            WHEN figures[1] >= 0.3 THEN 'Dificultad Media-Alta'
            ELSE 'Bloqueado' END AS factibilidad_tier
FROM typed
