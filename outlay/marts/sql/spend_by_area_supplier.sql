-- Spend and activity per area and supplier.
SELECT area_interna, id_proveedor, supplier_name, category, count(*) AS invoice_count,
       sum(monto_usd)::DECIMAL(28,4) AS total_usd_nominal,
       sum(monto_homogeneo_usd) AS total_homogeneo_usd, min(fecha) AS primera_factura,
       max(fecha) AS ultima_factura, count(DISTINCT periodo) AS periodos_activos
FROM spend_facts
GROUP BY ALL
