-- Each film's last record as the simple loader reads it.
SELECT * REPLACE (coalesce(title, '') AS title), min(src_file) OVER (PARTITION BY tmdb_id) AS first_file
FROM {{normalize_films}}
WHERE tmdb_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tmdb_id ORDER BY src_file DESC, src_pos DESC) = 1
