-- Pairs of area and supplier by province, category and top-five rank.
SELECT provincia, c.category, is_top5, count(*) AS pair_count,
       sum(spend_homogeneo) AS spend_homogeneo,
       count(DISTINCT area_interna) FILTER (flag_favoritism_40) AS count_favoritism
FROM concentration_by_area c
LEFT JOIN dim_suppliers USING (id_proveedor)
GROUP BY ALL
