-- The store after the whole feed. New films' ids depend on the batching and are left out.
WITH usable AS (
    SELECT * FROM {{valid_updates}} WHERE popularity IS NULL OR abs(popularity) < 9999999.9995
), latest AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, update_id DESC) = 1
), written AS (
    SELECT id AS tmdb_id, imdb_id, title, release_date, budget, revenue,
           CASE WHEN runtime BETWEEN 1 AND 1000 THEN runtime END AS runtime, vote_count,
           vote_average::VARCHAR::DECIMAL(4, 2) AS vote_average, fetched_at AS updated_at
    FROM latest
    WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.tmdb_id = id AND f.updated_at > fetched_at)
), old_links AS (
    SELECT tmdb_id, genre_id FROM film_genres JOIN films USING (film_id)
), links AS (
    SELECT * FROM old_links
    UNION ALL
    SELECT DISTINCT *
    FROM (SELECT id AS tmdb_id, unnest(genre_ids) AS genre_id FROM usable)
    SEMI JOIN genres USING (genre_id)
    ANTI JOIN old_links USING (tmdb_id, genre_id)
)
SELECT *, (SELECT count(*) FROM links WHERE links.tmdb_id = kept.tmdb_id) AS n_links
FROM (
    SELECT * FROM written
    UNION ALL
    SELECT tmdb_id, imdb_id, title, release_date, budget, revenue, runtime, vote_count, vote_average, updated_at
    FROM films ANTI JOIN written USING (tmdb_id)
) kept
