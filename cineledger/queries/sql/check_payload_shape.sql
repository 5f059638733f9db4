-- The shape of every genre and listing response.
WITH landed AS (
    SELECT 'genres' AS endpoint, 'genres' AS expected, response_id, http_status, body FROM genre_payloads
    UNION ALL
    SELECT 'discover', 'results', response_id, http_status, body FROM discover_pages
)
SELECT endpoint, response_id, http_status,
       CASE WHEN document IS NULL THEN 'not_json' WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN NOT list_contains(json_keys(document), expected) THEN 'missing_key' ELSE 'ok' END AS verdict
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM landed)
