-- The columns and sizes of the three tables and the view.
WITH described (object_name, column_name, column_no, column_type, n_rows) AS (
    SELECT 'films', column_name, row_number() OVER (), column_type, (SELECT count(*) FROM films)
    FROM (DESCRIBE films)
    UNION ALL
    SELECT 'genres', column_name, row_number() OVER (), column_type, (SELECT count(*) FROM genres)
    FROM (DESCRIBE genres)
    UNION ALL
    SELECT 'film_genres', column_name, row_number() OVER (), column_type, (SELECT count(*) FROM film_genres)
    FROM (DESCRIBE film_genres)
    UNION ALL
    SELECT 'v_films_enriched', column_name, row_number() OVER (), column_type, (SELECT count(*) FROM films)
    FROM (DESCRIBE SELECT * FROM {{films_view}})
)
SELECT object_name, column_name, column_no::INT AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type,
       n_rows
FROM described
