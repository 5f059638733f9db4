-- Responses per endpoint and hour.
WITH landed AS (
    SELECT endpoint, fetched_at, p.http_status, verdict = 'ok' AS sound
    FROM genre_payloads p JOIN {{check_payload_shape}} USING (response_id)
    WHERE endpoint = 'genres'
    UNION ALL
    SELECT endpoint, fetched_at, p.http_status, verdict = 'ok'
    FROM discover_pages p JOIN {{check_payload_shape}} USING (response_id)
    WHERE endpoint = 'discover'
    UNION ALL
    SELECT 'details', fetched_at, http_status, response_id IN (SELECT response_id FROM {{final_answers}})
    FROM film_details
)
SELECT endpoint, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (http_status = 200 AND sound) AS n_ok,
       count(*) FILTER (http_status = 200 AND NOT sound) AS n_bad_body,
       count(*) FILTER (http_status = 404) AS n_not_found, count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) - count(http_status) AS n_timed_out,
       count(*) FILTER (http_status NOT IN (200, 404, 429)) AS n_failed
FROM landed
GROUP BY endpoint, hour_start
