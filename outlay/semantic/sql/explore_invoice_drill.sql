-- Invoices above USD 15,000 in the last quarter of 2025.
SELECT id_factura, f.supplier_name, cuit, f.category, area_interna, fecha, monto_usd,
       monto_homogeneo_usd
FROM fact_invoices f
LEFT JOIN dim_suppliers USING (id_proveedor)
WHERE fecha BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' AND monto_usd > 15000
