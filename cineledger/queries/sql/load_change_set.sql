-- What a load would do to each film.
WITH compared AS (
    SELECT coalesce(i.tmdb_id, f.tmdb_id) AS tmdb_id, i.tmdb_id IS NOT NULL AS incoming, f.film_id,
           i.revenue - f.revenue AS revenue_delta,
           concat_ws(',',
               if(i.imdb_id IS DISTINCT FROM f.imdb_id, 'imdb_id', NULL),
               if(i.title IS DISTINCT FROM f.title, 'title', NULL),
               if(i.release_date IS DISTINCT FROM f.release_date, 'release_date', NULL),
               if(i.release_year IS DISTINCT FROM f.release_year, 'release_year', NULL),
               if(i.budget IS DISTINCT FROM f.budget, 'budget', NULL),
               if(i.revenue IS DISTINCT FROM f.revenue, 'revenue', NULL),
               if(i.runtime IS DISTINCT FROM f.runtime, 'runtime', NULL),
               if(i.vote_count IS DISTINCT FROM f.vote_count, 'vote_count', NULL),
               if(i.vote_average IS DISTINCT FROM f.vote_average, 'vote_average', NULL),
               if(i.popularity IS DISTINCT FROM f.popularity, 'popularity', NULL),
               if(i.original_language IS DISTINCT FROM f.original_language, 'original_language', NULL)) AS names
    FROM {{incoming_films}} i
    FULL JOIN films f ON f.tmdb_id = i.tmdb_id
)
SELECT tmdb_id,
       CASE WHEN film_id IS NULL THEN 'insert' WHEN NOT incoming THEN 'absent' WHEN names <> '' THEN 'update'
            ELSE 'same' END AS change_kind,
       if(change_kind = 'update', names, NULL) AS changed_columns,
       revenue_delta,
       (SELECT count(*) FROM film_genres l
        WHERE c.incoming AND l.film_id = c.film_id
          AND l.genre_id NOT IN (SELECT genre_id FROM {{film_genre_links}} n WHERE n.tmdb_id = c.tmdb_id))
           AS stale_links
FROM compared c
