-- Each raw record's genre ids and the list that they came from.
SELECT src_file, src_pos, tmdb_id, genre_id, if(genres[1] IS NULL, 'listing', 'detail') AS genre_source,
       coalesce(list_contains(genre_ids, genre_id), false) AS in_listing
FROM {{record_genres}}
JOIN raw_films USING (src_file, src_pos)
