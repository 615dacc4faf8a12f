-- Each projection against the three plausibility rules.
SELECT * EXCLUDE (factibilidad_tier),
       round(kpi_max - kpi_min, 4)::DECIMAL(20,4) AS expected_variacion,
       (factibilidad BETWEEN 0 AND 1) IS NOT TRUE AS bad_feasibility,
       (kpi_min > kpi_max) IS TRUE AS bad_range,
       (abs(kpi_max - kpi_min - variacion) > 0.0001) IS TRUE AS bad_spread
FROM stage_savings
