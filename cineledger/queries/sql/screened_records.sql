-- Every typed record with the number of the stage that drops it, null if none does.
WITH marked AS (
    SELECT *,
           tmdb_id IS NULL OR title IS NULL OR budget IS NULL OR revenue IS NULL OR vote_count IS NULL AS lacking
    FROM {{normalize_films}}
)
SELECT * EXCLUDE (lacking),
       CASE WHEN lacking THEN 1
            WHEN row_number() OVER (PARTITION BY tmdb_id, lacking ORDER BY src_file, src_pos) > 1 THEN 2
            WHEN budget <= 0 THEN 3
            WHEN revenue <= 0 THEN 4
            WHEN vote_count < 100 THEN 5
            WHEN vote_average NOT BETWEEN 0 AND 10 THEN 6
            WHEN release_year NOT BETWEEN 2000 AND 2026 THEN 8
       END AS dropped_at
FROM marked
