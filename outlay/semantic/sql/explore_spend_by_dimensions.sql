-- Invoice measures by attributes of the four dimensions.
SELECT s.provincia, s.cuit_valido, c.factibilidad_tier, t.quarter_label,
       (monto_usd > 15000) IS TRUE AS sobre_umbral_15k, count(*) AS invoice_count,
       count(DISTINCT s.supplier_key) AS known_suppliers, count(DISTINCT a.area_id) AS area_count,
       sum(monto_usd)::DECIMAL(28,4) AS raw_usd_spend,
       sum(monto_homogeneo_usd) AS homogeneous_usd_spend
FROM fact_invoices
LEFT JOIN dim_categories c USING (category)
LEFT JOIN dim_suppliers s USING (id_proveedor)
LEFT JOIN dim_areas a USING (area_interna)
LEFT JOIN dim_time t USING (periodo)
GROUP BY ALL
