-- Each quote against every agreed price for its item that is in force on its date.
SELECT id_cotizacion, quoted_usd AS precio_usd,
       min(offered_usd) FILTER (o.id_proveedor = q.id_proveedor) AS agreed_usd,
       min(offered_usd) AS best_usd,
       CASE WHEN NOT sound THEN 'INVALID' WHEN best_usd IS NULL THEN 'NO_AGREEMENT'
            WHEN agreed_usd IS NULL THEN 'OFF_AGREEMENT' WHEN quoted_usd > agreed_usd THEN 'ABOVE'
            ELSE 'WITHIN' END AS verdict
FROM typed_quotes q
LEFT JOIN agreed_prices o
    ON sound AND o.sku = q.sku AND offered_usd > 0 AND quoted_on BETWEEN first_day AND last_day
GROUP BY id_cotizacion, quoted_usd, sound
