-- Suppliers that lead an area's spend in at least two months.
WITH monthly AS (
    SELECT area_interna, periodo, id_proveedor, sum(monto_homogeneo_usd) AS spend
    FROM spend_facts
    WHERE fk_valido
    GROUP BY ALL
), leaders AS (
    SELECT DISTINCT ON (area_interna, periodo) * FROM monthly
    ORDER BY round(spend, 2) DESC NULLS LAST, id_proveedor
)
SELECT area_interna, id_proveedor, supplier_name, category, count(*) AS periodos_como_top,
       sum(spend) AS gasto_total_como_top, min(periodo) AS primer_periodo_top,
       max(periodo) AS ultimo_periodo_top,
       CASE WHEN count(*) >= 6 THEN 'FAVORITISM SISTEMÁTICO'
            WHEN count(*) >= 3 THEN 'FAVORITISM RECURRENTE'
            ELSE 'AISLADO' END AS favoritism_severity
FROM leaders
JOIN dim_suppliers USING (id_proveedor)
GROUP BY ALL
HAVING count(*) >= 2
