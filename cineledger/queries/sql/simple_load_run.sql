-- The analysis view after loading the files before the first bad one.
WITH loaded AS (
    SELECT n.*, last_id, row_number() OVER (ORDER BY src_file, src_pos) AS place
    FROM {{normalize_films}} n
    JOIN {{load_conditions}} ON genres_accepted
    WHERE coalesce(src_file < (SELECT min(src_file) FROM {{enforce_constraints}}), true)
), last_copies AS (
    SELECT *, min(place) OVER (PARTITION BY tmdb_id) AS first_place
    FROM loaded
    QUALIFY place = max(place) OVER (PARTITION BY tmdb_id)
), new_films AS (
    SELECT coalesce(f.film_id, last_id + row_number() OVER (PARTITION BY f.film_id ORDER BY first_place))
               AS film_id,
           c.* EXCLUDE (src_file, src_pos, last_id, place, first_place)
               REPLACE (coalesce(c.title, '') AS title, c.vote_average::VARCHAR::DECIMAL(4, 2) AS vote_average,
                        c.popularity::VARCHAR::DECIMAL(10, 3) AS popularity)
    FROM last_copies c
    LEFT JOIN films f ON f.tmdb_id = c.tmdb_id
    UNION ALL
    SELECT * EXCLUDE (created_at, updated_at) FROM films ANTI JOIN loaded USING (tmdb_id)
), new_links AS (
    SELECT film_id, genre_id FROM film_genres
    UNION ALL
    SELECT DISTINCT film_id, genre_id
    FROM {{record_genres}}
    SEMI JOIN loaded USING (src_file, src_pos)
    JOIN new_films USING (tmdb_id)
    ANTI JOIN film_genres USING (film_id, genre_id)
)
SELECT film_id, tmdb_id, imdb_id, title, release_date, release_year, budget, revenue, revenue - budget AS profit,
       CASE WHEN budget > 0 THEN revenue / budget END AS roi,
       runtime, vote_count, vote_average, popularity, original_language,
       (SELECT string_agg(name, ', ' ORDER BY name) FROM new_links l JOIN {{upsert_genres}} USING (genre_id)
        WHERE l.film_id = new_films.film_id) AS genres
FROM new_films
