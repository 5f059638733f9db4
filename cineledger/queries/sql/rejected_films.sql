-- The records that cleaning drops.
SELECT src_file, src_pos, r.id, stage, r.budget, r.revenue, r.vote_count,
       EXISTS (SELECT 1 FROM {{clean_films}} c WHERE c.tmdb_id = r.id) AS film_survives
FROM raw_films r
JOIN {{screened_records}} USING (src_file, src_pos)
JOIN {{cleaning_stages}} ON stage_no = dropped_at
