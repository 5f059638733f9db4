-- The extractor's records as read back.
SELECT request_year, src_pos, id, title, release_date, vote_count, vote_average, imdb_id, budget, revenue, runtime,
       len(genres)::INT AS n_genres
FROM {{extracted_records}}
