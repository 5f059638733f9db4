-- The sorted view as it comes back from CSV.
SELECT row_number() OVER (ORDER BY v.release_year NULLS LAST, v.title, v.tmdb_id) AS row_no,
       * REPLACE (nullif(imdb_id, '') AS imdb_id, nullif(title, '') AS title,
                  nullif(original_language, '') AS original_language, nullif(genres, '') AS genres)
FROM {{films_view}} v
