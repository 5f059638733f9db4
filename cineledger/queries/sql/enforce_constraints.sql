-- The constraints that each uncleaned record breaks.
WITH tested AS (
    SELECT src_file, src_pos, n.tmdb_id, unnest([
        if(n.tmdb_id IS NULL OR n.budget IS NULL OR n.revenue IS NULL, 'not_null', NULL),
        if(n.budget <= 0, 'chk_budget_positive', NULL),
        if(n.revenue <= 0, 'chk_revenue_positive', NULL),
        if(coalesce(n.vote_count, 0) < 100, 'chk_vote_count', NULL),
        if((r.runtime IS NOT NULL AND n.runtime IS NULL) OR (r.popularity IS NOT NULL AND n.popularity IS NULL)
           OR (r.vote_average IS NOT NULL AND n.vote_average IS NULL)
           OR abs(n.vote_average) >= 99.995 OR abs(n.popularity) >= 9999999.9995, 'stored_type', NULL)
    ]) AS violation
    FROM raw_films r
    JOIN {{normalize_films}} n USING (src_file, src_pos)
)
SELECT src_file, src_pos, violation, tmdb_id FROM tested WHERE violation IS NOT NULL
UNION
SELECT src_file, src_pos, 'fk_genre', tmdb_id
FROM {{record_genres}}
WHERE genre_id NOT IN (SELECT id FROM raw_genres UNION SELECT genre_id FROM genres)
