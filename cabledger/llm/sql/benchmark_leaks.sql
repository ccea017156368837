WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS number,
           regexp_extract_all(
               regexp_replace(lower(text), '([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])', ' \1 ', 'g'),
               '[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]|[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
),
items AS (SELECT *, least(len(words), 8) AS k FROM texts WHERE is_item AND len(words) > 0),
item_runs AS (
    SELECT id AS item_id, number, len(words) AS n, k, unnest(range(1, len(words) - k + 2)) AS start,
           unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS run
    FROM items
),
document_runs AS (
    SELECT id AS doc_id, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS run
    FROM texts, (SELECT DISTINCT k FROM items) WHERE NOT is_item
),
leaks AS (
    SELECT doc_id, item_id
    FROM (SELECT doc_id, item_id, number, n, unnest(range(start, start + k)) AS place
          FROM item_runs JOIN document_runs USING (run))
    GROUP BY doc_id, item_id, number, n HAVING 2 * count(DISTINCT place) >= n
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
       min(item_id) AS first_item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
