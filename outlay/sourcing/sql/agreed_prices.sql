-- Every listed item of every agreement, with its price.
SELECT id_proveedor, first_day, last_day, sku,
       CASE WHEN regexp_full_match(replace(precio_usd, '.', ''), '[+-]?(\d+,?\d*|,\d+)')
            THEN TRY_CAST(translate(precio_usd, ',.', '.') AS DECIMAL(18,4)) END AS offered_usd
FROM (SELECT id_proveedor, first_day, last_day,
             regexp_replace(COLUMNS('sku|precio_usd'),
                            '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
      FROM (SELECT *, unnest(precios, recursive := true) FROM agreement_terms))
