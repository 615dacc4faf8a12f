-- The final state of every invoice that the feed names.
SELECT id_factura, d.id_evento AS last_event, d.event_count, d.operacion = 'BAJA' AS cancelled,
       l.id_proveedor, l.monto_usd, l.area_interna, l.fecha_parsed, l.articulos, l.fk_valido
FROM deciding_events d
LEFT JOIN live_invoices l USING (id_factura)
