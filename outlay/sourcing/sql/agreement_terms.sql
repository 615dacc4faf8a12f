-- Agreements with typed dates; an unreadable date is null and so covers nothing.
WITH trimmed AS (
    SELECT id_acuerdo, precios,
           regexp_replace(COLUMNS('id_proveedor|vigencia'),
                          '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
    FROM acuerdos_marco
)
SELECT id_acuerdo, nullif(id_proveedor, '') AS id_proveedor, precios,
       CASE WHEN regexp_full_match(vigencia_desde, '\d\d?/\d\d?/\d{4}')
             AND vigencia_desde NOT LIKE '%/0000'
            THEN try_strptime(vigencia_desde, '%d/%m/%Y')::DATE END AS first_day,
       coalesce(
           CASE WHEN regexp_full_match(vigencia_hasta, '\d\d?/\d\d?/\d{4}')
                 AND vigencia_hasta NOT LIKE '%/0000'
                THEN try_strptime(vigencia_hasta, '%d/%m/%Y')::DATE END,
           if(coalesce(vigencia_hasta, '') = '', 'infinity'::DATE, NULL)) AS last_day
FROM trimmed
