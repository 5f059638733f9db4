-- The clean films against the store, before and after the merge.
WITH compared AS (
    SELECT 'before' AS moment, c.tmdb_id AS expected, s.tmdb_id AS kept
    FROM {{clean_films}} c FULL JOIN films s ON s.tmdb_id = c.tmdb_id
    UNION ALL
    SELECT 'after', c.tmdb_id, s.tmdb_id
    FROM {{clean_films}} c FULL JOIN {{upsert_films}} s ON s.tmdb_id = c.tmdb_id
    UNION ALL
    SELECT unnest(['before', 'after']), NULL, NULL
)
SELECT moment, count(expected) AS n_expected, count(kept) AS n_stored,
       count(expected) FILTER (kept IS NULL) AS n_missing, count(kept) FILTER (expected IS NULL) AS n_extra,
       array_to_string(min(expected, 5) FILTER (kept IS NULL), ',') AS missing_examples,
       CASE WHEN n_missing > 0 THEN 'FAIL' WHEN n_extra > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM compared
GROUP BY moment
