-- Every stored film with the entry that survives of its cluster, and the links that this leaves it.
WITH fates AS (
    SELECT tmdb_id, film_id, arg_min(tmdb_id, film_id) OVER (PARTITION BY cluster_id) AS survivor_id
    FROM films JOIN {{duplicate_film_clusters}} USING (tmdb_id)
), pooled AS (
    SELECT survivor_id AS tmdb_id, count(DISTINCT genre_id) AS n_links,
           count(DISTINCT genre_id) FILTER (fates.tmdb_id = survivor_id) AS n_own
    FROM fates JOIN film_genres USING (film_id)
    GROUP BY survivor_id
)
SELECT tmdb_id, film_id, survivor_id, tmdb_id = survivor_id AS still_stored,
       coalesce(n_links, 0) AS n_links, coalesce(n_links - n_own, 0) AS n_gained
FROM fates LEFT JOIN pooled USING (tmdb_id)
