-- The films stored after merging the clean ones.
WITH written AS (
    SELECT coalesce(f.film_id,
                    last_id + row_number() OVER (PARTITION BY f.film_id ORDER BY src_file, src_pos)) AS film_id,
           i.* EXCLUDE (src_file, src_pos),
           coalesce(f.created_at, TIMESTAMPTZ '2026-10-01 00:00:00+00') AS created_at,
           TIMESTAMPTZ '2026-10-01 00:00:00+00' AS updated_at
    FROM {{incoming_films}} i
    JOIN {{load_conditions}} ON films_accepted
    LEFT JOIN films f ON f.tmdb_id = i.tmdb_id
)
SELECT * FROM written
UNION ALL
SELECT * FROM films ANTI JOIN written USING (tmdb_id)
