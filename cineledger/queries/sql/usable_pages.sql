-- The latest good response for each page within the limit.
SELECT *
FROM {{parsed_pages}}
WHERE page_no BETWEEN 1 AND 500
QUALIFY row_number() OVER (PARTITION BY request_year, listing_id, page_no
                           ORDER BY fetched_at DESC, response_id DESC) = 1
