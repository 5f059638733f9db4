-- Each file's part in a load that was recovered by setting records aside.
WITH marked AS (
    SELECT src_file, src_pos, id,
           EXISTS (SELECT 1 FROM {{enforce_constraints}} v WHERE v.src_file = r.src_file AND v.src_pos = r.src_pos)
               AS set_aside
    FROM raw_films r
), placed AS (
    SELECT *, min(src_file) FILTER (set_aside) OVER () AS bad_file,
           row_number() OVER (PARTITION BY id, set_aside ORDER BY src_file, src_pos) = 1 AS is_first,
           row_number() OVER (PARTITION BY id, set_aside ORDER BY src_file DESC, src_pos DESC) = 1 AS is_last,
           (SELECT genres_accepted FROM {{load_conditions}}) AS runs
    FROM marked
)
SELECT src_file,
       CASE WHEN NOT runs OR src_file > bad_file THEN 'not_reached' WHEN src_file = bad_file THEN 'failed'
            ELSE 'loaded' END AS first_run,
       count(*) AS n_records, count(*) FILTER (set_aside) AS n_set_aside,
       count(*) FILTER (runs AND NOT set_aside AND is_first AND film_id IS NULL) AS n_new,
       count(*) FILTER (runs AND NOT set_aside AND is_last) AS n_final
FROM placed
LEFT JOIN films ON tmdb_id = id
GROUP BY ALL
