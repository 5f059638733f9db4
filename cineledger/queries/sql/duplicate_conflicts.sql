-- Differences between each film's first and last record.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY src_file, src_pos) AS copy_no
    FROM {{normalize_films}}
), copied AS (
    SELECT tmdb_id, count(*) AS n_copies, count(DISTINCT src_file) AS n_files
    FROM numbered
    GROUP BY tmdb_id
    HAVING count(*) > 1
)
SELECT c.*, a.src_file AS first_file, z.src_file AS last_file,
       nullif(concat_ws(',',
           if(a.title IS DISTINCT FROM z.title, 'title', NULL),
           if(a.release_date IS DISTINCT FROM z.release_date, 'release_date', NULL),
           if(a.budget IS DISTINCT FROM z.budget, 'budget', NULL),
           if(a.revenue IS DISTINCT FROM z.revenue, 'revenue', NULL),
           if(a.runtime IS DISTINCT FROM z.runtime, 'runtime', NULL),
           if(a.vote_count IS DISTINCT FROM z.vote_count, 'vote_count', NULL),
           if(a.vote_average IS DISTINCT FROM z.vote_average, 'vote_average', NULL)), '') AS differing
FROM copied c
JOIN numbered a ON a.tmdb_id = c.tmdb_id AND a.copy_no = 1
JOIN numbered z ON z.tmdb_id = c.tmdb_id AND z.copy_no = c.n_copies
