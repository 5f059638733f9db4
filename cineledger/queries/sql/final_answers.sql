-- The detail responses that settle a request.
SELECT response_id, id, fetched_at, http_status, detail.imdb_id, detail.budget, detail.revenue, detail.runtime,
       CASE WHEN json_exists(document, '$.genres') THEN detail.genres ELSE [] END AS genres
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
           from_json(document, '{"imdb_id": "VARCHAR", "budget": "BIGINT", "revenue": "BIGINT",
                                 "runtime": "BIGINT", "genres": [{"id": "BIGINT"}]}') AS detail
    FROM film_details
)
WHERE http_status = 404 OR (http_status = 200 AND json_type(document) = 'OBJECT')
