-- The top candidates' savings by feasibility tier and eligibility.
SELECT factibilidad_tier, eligible,
       sum(COLUMNS('(min|base|max)_savings_usd')) FILTER (is_top) AS "total_\1_savings",
       count(category) FILTER (is_top) AS candidate_count
FROM (SELECT *, candidacy_status LIKE 'TOP %' AS is_top FROM sourcing_candidates)
GROUP BY ALL
