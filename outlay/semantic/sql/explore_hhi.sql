-- Concentration measures per label and over all areas.
SELECT coalesce(hhi_label, 'TOTAL') AS hhi_label, count(*) AS area_count, avg(hhi_score) AS avg_hhi,
       count(*) FILTER (concentration_risk = 'RIESGO ALTO') AS areas_alto_riesgo
FROM hhi_by_area h
GROUP BY ROLLUP (h.hhi_label)
