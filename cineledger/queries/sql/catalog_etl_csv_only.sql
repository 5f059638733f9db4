-- The film export as it comes back from CSV.
SELECT * REPLACE (nullif(imdb_id, '') AS imdb_id, nullif(title, '') AS title, nullif(genres, '') AS genres)
FROM {{films_enriched}}
WHERE NOT EXISTS (SELECT 1 FROM {{quality_gate}} WHERE status = 'FAIL')
