WITH texts AS (
  SELECT doc_id, item_id, regexp_extract_all(
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), places AS (
  SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts
), item_windows AS (
  SELECT item_id, least(len(words), 13) AS size, words[place:place + size - 1] AS run
  FROM places WHERE doc_id IS NULL AND place + size - 1 <= len(words)
), document_windows AS (
  SELECT doc_id, place, words[place:place + size - 1] AS run
  FROM places, (SELECT DISTINCT size FROM item_windows)
  WHERE doc_id IS NOT NULL AND place + size - 1 <= len(words)
), hits AS (
  SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS items
  FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM document_windows JOIN item_windows USING (run))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
