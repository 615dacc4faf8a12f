-- Totals over the top candidates.
SELECT count(category) AS total_categories, count(*) FILTER (is_top) AS top_candidates,
       sum(total_homogeneo) AS total_addressable_spend,
       sum(if(is_top, total_homogeneo, 0)) AS candidate_spend,
       sum(if(is_top, COLUMNS('(min|base|max)_savings_usd'), 0)) AS "total_\1_savings"
FROM (SELECT *, candidacy_status LIKE 'TOP %' AS is_top FROM sourcing_candidates)
