-- The successful listing responses that hold an array of results.
SELECT response_id, request_year, listing_id, page_no, fetched_at,
       coalesce(json_extract_string(document, '$.total_pages')::BIGINT, 1) AS total_pages,
       from_json(json_extract(document, '$.results'),
                 '[{"id": "BIGINT", "title": "VARCHAR", "original_title": "VARCHAR", "release_date": "VARCHAR",
                    "original_language": "VARCHAR", "vote_count": "BIGINT", "vote_average": "DOUBLE",
                    "popularity": "DOUBLE", "adult": "BOOLEAN", "video": "BOOLEAN", "genre_ids": ["BIGINT"]}]')
           AS results
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM discover_pages)
WHERE http_status = 200 AND json_type(document, '$.results') = 'ARRAY'
