-- Every alerted window with the ordered list of its invoices.
SELECT id_proveedor, area_interna, window_end, window_start, alert_count, window_total_usd,
       list({'fac': id_factura, 'dt': fecha, 'amt': monto_usd} ORDER BY fecha, id_factura)
           AS window_facturas
FROM split_purchase_members
GROUP BY ALL
