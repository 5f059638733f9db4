-- Failed checks per cache file, before cleaning.
WITH flagged AS (
    SELECT src_file,
           n.tmdb_id IS NULL OR n.title IS NULL OR n.budget IS NULL OR n.revenue IS NULL
               OR n.vote_count IS NULL AS lacking,
           r.id IS NOT NULL AND row_number() OVER (PARTITION BY r.id ORDER BY src_file, src_pos) > 1 AS repeated,
           (r.release_date <> '' AND n.release_date IS NULL) OR (r.budget <> '' AND n.budget IS NULL)
               OR (r.revenue <> '' AND n.revenue IS NULL) OR (r.runtime <> '' AND n.runtime IS NULL)
               OR (r.vote_count <> '' AND n.vote_count IS NULL) OR (r.popularity <> '' AND n.popularity IS NULL)
               OR (r.vote_average <> '' AND n.vote_average IS NULL) AS junk,
           n.budget <= 0 OR n.revenue <= 0 OR n.vote_count < 100 AS too_low,
           n.vote_average NOT BETWEEN 0 AND 10 AS off_scale,
           EXISTS (SELECT 1 FROM {{record_genres}} g
                   WHERE g.src_file = r.src_file AND g.src_pos = r.src_pos
                     AND g.genre_id NOT IN (SELECT id FROM raw_genres)) AS stray
    FROM raw_films r
    JOIN {{normalize_films}} n USING (src_file, src_pos)
)
SELECT src_file, count(*) AS n_records, count(*) FILTER (lacking) AS null_required,
       count(*) FILTER (repeated) AS duplicates, count(*) FILTER (junk) AS unreadable,
       count(*) FILTER (too_low) AS out_of_range, count(*) FILTER (off_scale) AS bad_rating,
       count(*) FILTER (stray) AS unknown_genre,
       CASE WHEN bool_or(lacking OR repeated OR junk OR too_low OR off_scale OR stray) THEN 'FAIL'
            ELSE 'PASS' END AS status
FROM flagged
GROUP BY src_file
