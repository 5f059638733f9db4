-- Each listed film with the earliest final answer within an hour.
WITH listed AS (
    SELECT response_id, fetched_at, (generate_subscripts(results, 1) - 1)::INT AS result_pos,
           unnest(results) AS film
    FROM {{parsed_pages}}
)
SELECT l.response_id AS page_response_id, result_pos, film.id AS id, a.response_id AS detail_response_id,
       CASE WHEN a.id IS NULL THEN 'unanswered' WHEN http_status = 404 THEN 'not_found'
            WHEN coalesce(a.budget, 0) = 0 OR coalesce(a.revenue, 0) = 0 THEN 'no_money' ELSE 'kept' END
           AS outcome,
       if(outcome = 'kept', a.budget, NULL) AS budget, if(outcome = 'kept', a.revenue, NULL) AS revenue
FROM listed l
LEFT JOIN {{final_answers}} a
       ON a.id = film.id AND epoch_us(a.fetched_at) - epoch_us(l.fetched_at) BETWEEN 0 AND 3600000000
WHERE film.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.response_id, result_pos ORDER BY a.fetched_at, a.response_id) = 1
