WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
positions AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split),
runs AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT doc_id, word, position, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM runs),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (WHERE removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM split) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
