-- All known suppliers ranked by adjusted spend.
WITH spend AS (
    SELECT id_proveedor, category, count(*) AS invoice_count,
           sum(monto_homogeneo_usd) AS spend_homogeneo
    FROM spend_facts
    WHERE fk_valido AND monto_homogeneo_usd IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS spend_rank,
       sum(spend_homogeneo) OVER ranking / nullif(sum(spend_homogeneo) OVER (), 0)
           AS cumulative_share,
       sum(spend_homogeneo) OVER ranking - spend_homogeneo < 0.8 * sum(spend_homogeneo) OVER ()
           AS is_core
FROM spend
WINDOW ranking AS (ORDER BY round(spend_homogeneo, 2) DESC, id_proveedor)
