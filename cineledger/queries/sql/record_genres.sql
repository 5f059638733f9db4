-- Each raw record's own genre ids.
SELECT DISTINCT *
FROM (
    SELECT src_file, src_pos, id AS tmdb_id,
           unnest(CASE WHEN genres[1] IS NOT NULL THEN [g.id FOR g IN genres] ELSE genre_ids END) AS genre_id
    FROM raw_films
)
WHERE genre_id IS NOT NULL
