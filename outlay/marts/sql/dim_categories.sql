-- Supplier categories with their most feasible projection.
SELECT category, supplier_count, factibilidad, factibilidad_tier, kpi_min, kpi_max, variacion,
       rubros IS NOT NULL AS tiene_savings_proy
FROM (SELECT rubro AS category, count(*) AS supplier_count FROM stage_suppliers GROUP BY ALL)
LEFT JOIN stage_savings ON upper(rubros) = upper(category)
QUALIFY row_number() OVER (
    PARTITION BY category
    ORDER BY factibilidad DESC NULLS LAST, kpi_min DESC NULLS LAST,
             kpi_max DESC NULLS LAST, variacion DESC NULLS LAST) = 1
