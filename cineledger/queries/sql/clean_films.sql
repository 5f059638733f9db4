-- One valid row per film.
SELECT * EXCLUDE (dropped_at) REPLACE (CASE WHEN runtime BETWEEN 1 AND 1000 THEN runtime END AS runtime)
FROM {{screened_records}}
WHERE dropped_at IS NULL
