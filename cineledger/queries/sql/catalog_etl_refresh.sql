-- The stored films after a run on a cache rebuilt from the landed responses.
WITH typed AS (
    SELECT * REPLACE (coalesce(nullif(title, ''), original_title) AS title),
           CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN year(try_cast(release_date AS DATE))::INT END AS release_year
    FROM {{extracted_records}}
), cleaned AS (
    SELECT *
    FROM typed
    WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_year, src_pos) = 1
        AND budget > 0 AND revenue > 0 AND coalesce(vote_average BETWEEN 0 AND 10, true)
), fresh_links AS (
    SELECT DISTINCT *
    FROM (
        SELECT id AS tmdb_id,
               unnest(CASE WHEN t.genres[1] IS NOT NULL THEN [g.id FOR g IN t.genres] ELSE genre_ids END)
                   AS genre_id
        FROM typed t SEMI JOIN cleaned USING (id)
    )
    WHERE genre_id IS NOT NULL
), merged AS (
    SELECT * FROM {{unwrap_genre_payload}}
    UNION ALL
    SELECT * FROM genres ANTI JOIN {{unwrap_genre_payload}} USING (genre_id)
), conditions AS (
    SELECT *, genres_stored AND NOT EXISTS (SELECT 1 FROM cleaned WHERE abs(popularity) >= 9999999.9995)
               AS films_stored
    FROM (
        SELECT EXISTS (SELECT 1 FROM {{usable_genre_payloads}}) AND EXISTS (SELECT 1 FROM cleaned)
               AND NOT EXISTS (SELECT 1 FROM fresh_links ANTI JOIN {{unwrap_genre_payload}} USING (genre_id))
               AND (SELECT count(*) = count(DISTINCT name) FROM merged) AS genres_stored
    )
), written AS (
    SELECT id AS tmdb_id, title, release_year, budget, revenue,
           CASE WHEN runtime BETWEEN 1 AND 1000 THEN runtime END AS runtime, vote_count,
           vote_average::VARCHAR::DECIMAL(4, 2) AS vote_average, TIMESTAMPTZ '2026-10-01 00:00:00+00' AS updated_at
    FROM cleaned JOIN conditions ON films_stored
), names AS (
    SELECT genre_id, name FROM merged JOIN conditions ON genres_stored
    UNION ALL
    SELECT genre_id, name FROM genres JOIN conditions ON NOT genres_stored
), old_links AS (
    SELECT tmdb_id, genre_id FROM film_genres JOIN films USING (film_id)
), links AS (
    SELECT * FROM old_links
    UNION ALL
    SELECT tmdb_id, genre_id
    FROM fresh_links JOIN conditions ON films_stored ANTI JOIN old_links USING (tmdb_id, genre_id)
)
SELECT * EXCLUDE (updated_at),
       (SELECT string_agg(name, ', ' ORDER BY name) FROM links JOIN names USING (genre_id)
        WHERE links.tmdb_id = kept.tmdb_id) AS genres,
       updated_at
FROM (
    SELECT * FROM written
    UNION ALL
    SELECT tmdb_id, title, release_year, budget, revenue, runtime, vote_count, vote_average, updated_at
    FROM films ANTI JOIN written USING (tmdb_id)
) kept
