-- Invoice measures by purchase type, area and year, numbered from the latest and largest.
WITH cells AS (
    SELECT tipo_compra, area_interna, year(fecha)::INT AS fecha_year, count(*) AS invoice_count,
           count(DISTINCT id_proveedor) AS supplier_count,
           sum(monto_usd)::DECIMAL(28,4) AS raw_usd_spend,
           sum(monto_homogeneo_usd) AS homogeneous_usd_spend, avg(monto_usd) AS avg_invoice_usd,
           count(*) FILTER (monto_usd > 15000) AS invoices_sobre_15k,
           invoices_sobre_15k / invoice_count AS pct_sobre_15k
    FROM fact_invoices
    JOIN (SELECT id_factura, tipo_compra FROM purchase_type_tagging) USING (id_factura)
    GROUP BY tipo_compra, area_interna, fecha_year
)
SELECT tipo_compra, area_interna, fecha_year,
       row_number() OVER (ORDER BY fecha_year DESC NULLS LAST, raw_usd_spend DESC NULLS LAST,
                                   area_interna NULLS LAST, tipo_compra) AS sort_position,
       * EXCLUDE (tipo_compra, area_interna, fecha_year)
FROM cells
