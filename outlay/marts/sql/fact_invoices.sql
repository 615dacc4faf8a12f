-- Staged invoices with supplier, month and adjusted amount.
WITH based AS (
    SELECT *, (SELECT tc_periodo FROM dim_time ORDER BY periodo DESC LIMIT 1) AS tc_base
    FROM stage_invoices
)
SELECT id_factura AS invoice_key, id_factura, id_proveedor, supplier_name, category, category_raw,
       provincia, area_interna, fecha_parsed AS fecha, articulos, periodo, year, month_num,
       quarter_label, year_month_label, monto_usd, tc_periodo, ipc, ipc_fecha_max AS ipc_max,
       deflation_coeff, tc_base,
       monto_usd::DECIMAL(38,4) * tc_periodo AS monto_ars_nominal,
       monto_ars_nominal::DOUBLE * deflation_coeff / nullif(tc_base, 0) AS monto_homogeneo_usd,
       fk_valido, monto_positivo, fecha_ok
FROM based
LEFT JOIN dim_suppliers USING (id_proveedor)
LEFT JOIN dim_time USING (periodo)
