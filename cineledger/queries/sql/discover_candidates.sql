-- The candidates of each year.
SELECT * EXCLUDE (original_title, adult, video, genre_ids) FROM {{candidate_films}}
