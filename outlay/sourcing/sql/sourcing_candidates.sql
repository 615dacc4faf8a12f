-- Categories ranked for framework agreements.
WITH figures AS (
    SELECT category, count(*) AS invoice_count, count(DISTINCT id_proveedor) AS distinct_suppliers,
           count(DISTINCT area_interna) AS distinct_areas, distinct_suppliers > 20 AS eligible,
           sum(monto_usd)::DECIMAL(28,4) AS total_usd, sum(monto_homogeneo_usd) AS total_homogeneo,
           avg(monto_homogeneo_usd) AS avg_invoice_homogeneo, max(monto_usd) AS max_invoice_usd,
           count(*) FILTER (monto_usd > 15000) AS facturas_sobre_umbral,
           factibilidad, factibilidad_tier, kpi_min, kpi_max
    FROM spend_facts
    LEFT JOIN dim_categories USING (category)
    GROUP BY category, factibilidad, factibilidad_tier, kpi_min, kpi_max
), savings AS (
    SELECT *, total_homogeneo * factibilidad AS feasible,
           round(feasible * kpi_min) AS min_savings_usd,
           round(feasible * (kpi_min + kpi_max) / 2) AS base_savings_usd,
           round(feasible * kpi_max) AS max_savings_usd
    FROM figures
), scores AS (
    SELECT *, invoice_count / (SELECT max(invoice_count) FROM savings) AS freq_score,
           distinct_suppliers / (SELECT nullif(max(distinct_suppliers), 0) FROM savings)
               AS dispersion_score,
           base_savings_usd / (SELECT nullif(max(base_savings_usd), 0) FROM savings)
               AS savings_score
    FROM savings
), ranks AS (
    SELECT *, 0.4 * freq_score + 0.3 * dispersion_score + 0.3 * coalesce(savings_score, 0) AS score,
           (dense_rank() OVER (ORDER BY score DESC NULLS LAST))::INT AS candidate_rank
    FROM scores
)
SELECT category, candidate_rank,
       CASE WHEN NOT eligible OR candidate_rank > 6 THEN 'NO PRIORIZADO'
            WHEN candidate_rank > 3 THEN 'CANDIDATO SECUNDARIO'
            ELSE 'TOP CANDIDATO ACUERDO MARCO' END AS candidacy_status,
       * EXCLUDE (category, candidate_rank, feasible, score), round(score, 4) AS composite_score
FROM ranks
