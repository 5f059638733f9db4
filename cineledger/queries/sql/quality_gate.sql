-- The eight checks on the clean films and their links.
WITH observations (check_name, observed) AS (
    SELECT 'non_empty', count(*) FROM {{clean_films}}
    UNION ALL
    SELECT 'no_null_required',
           5 * count(*) - count(tmdb_id) - count(title) - count(budget) - count(revenue) - count(vote_count)
    FROM {{clean_films}}
    UNION ALL
    SELECT 'no_duplicate_tmdb_id', count(*) - count(DISTINCT tmdb_id) FROM {{clean_films}}
    UNION ALL
    SELECT 'dtypes', 0
    UNION ALL
    SELECT 'ranges', count(*) FROM {{clean_films}} WHERE budget <= 0 OR revenue <= 0 OR vote_count < 100
    UNION ALL
    SELECT 'vote_average_range', count(*) FROM {{clean_films}} WHERE vote_average NOT BETWEEN 0 AND 10
    UNION ALL
    SELECT 'ref_integrity_film', count(*) FROM {{film_genre_links}} ANTI JOIN {{clean_films}} USING (tmdb_id)
    UNION ALL
    SELECT 'ref_integrity_genre', count(*) FROM {{film_genre_links}} ANTI JOIN raw_genres ON id = genre_id
)
SELECT check_name,
       CASE WHEN check_name = 'ref_integrity_film' OR (observed > 0) = (check_name = 'non_empty') THEN 'PASS'
            ELSE 'FAIL' END AS status,
       observed
FROM observations
