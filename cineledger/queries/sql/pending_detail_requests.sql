-- The candidates without a final answer.
SELECT id, count(response_id) AS attempts,
       last(http_status ORDER BY fetched_at, response_id) AS last_status, max(fetched_at) AS last_fetched_at,
       CASE WHEN attempts = 0 THEN 'never_requested' WHEN attempts < 3 THEN 'retry' ELSE 'exhausted' END
           AS request_state
FROM (SELECT id FROM {{candidate_films}} EXCEPT SELECT id FROM {{final_answers}})
LEFT JOIN film_details USING (id)
GROUP BY id
