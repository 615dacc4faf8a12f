-- Each quote with its date and price, and whether it is sound.
SELECT id_cotizacion, id_proveedor, sku,
       CASE WHEN regexp_full_match(fecha, '\d\d?/\d\d?/\d{4}')
             AND fecha NOT LIKE '%/0000'
            THEN try_strptime(fecha, '%d/%m/%Y')::DATE END AS quoted_on,
       CASE WHEN regexp_full_match(replace(precio_usd, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
            THEN TRY_CAST(translate(precio_usd, ',.', '.') AS DECIMAL(18,4)) END AS quoted_usd,
       coalesce(quoted_on IS NOT NULL AND sku <> '' AND quoted_usd > 0, false) AS sound
FROM (SELECT id_cotizacion,
             regexp_replace(COLUMNS(* EXCLUDE id_cotizacion),
                            '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
      FROM cotizaciones)
