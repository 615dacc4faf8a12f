-- Each invoice with the newest agreement in force with its supplier on its date.
SELECT id_factura, i.id_proveedor, fecha_parsed AS fecha, monto_usd,
       if(id_acuerdo IS NULL, 'SPOT', 'ACUERDO MARCO') AS tipo_compra, id_acuerdo
FROM stage_invoices i
LEFT JOIN agreement_terms a
    ON a.id_proveedor = i.id_proveedor AND fecha_parsed BETWEEN first_day AND last_day
QUALIFY row_number() OVER (PARTITION BY id_factura ORDER BY first_day DESC, id_acuerdo DESC) = 1
