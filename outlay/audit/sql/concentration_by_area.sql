-- Each known supplier's share and rank within each area.
WITH pairs AS (
    SELECT area_interna, id_proveedor, supplier_name, category,
           total_homogeneo_usd AS spend_homogeneo, total_usd_nominal AS spend_usd,
           invoice_count, periodos_activos
    FROM spend_by_area_supplier
    SEMI JOIN dim_suppliers USING (id_proveedor)
    WHERE area_interna IS NOT NULL
)
SELECT *, sum(spend_homogeneo) OVER area AS area_total_homogeneo,
       (sum(spend_usd) OVER area)::DECIMAL(28,4) AS area_total_usd,
       (sum(invoice_count) OVER area)::BIGINT AS area_invoices,
       count(*) OVER area AS area_supplier_count,
       spend_homogeneo / nullif(area_total_homogeneo, 0) AS share_homogeneo,
       spend_usd::DOUBLE / nullif(area_total_usd, 0) AS share_usd,
       row_number() OVER (area ORDER BY round(spend_homogeneo, 2) DESC NULLS LAST, id_proveedor)
           AS rank_area,
       share_homogeneo ** 2 * 10000 AS hhi_comp,
       rank_area = 1 AS is_top1, rank_area <= 5 AS is_top5,
       if(is_top1, share_homogeneo > 0.4, false) AS flag_favoritism_40,
       if(is_top1, share_homogeneo > 0.6, false) AS flag_favoritism_60
FROM pairs
WINDOW area AS (PARTITION BY area_interna)
