-- The records that the extractor writes.
SELECT *, row_number() OVER (PARTITION BY request_year ORDER BY listing_id, page_no, result_pos) - 1 AS src_pos
FROM {{candidate_films}}
JOIN {{latest_details}} USING (id)
WHERE http_status = 200 AND budget <> 0 AND revenue <> 0
