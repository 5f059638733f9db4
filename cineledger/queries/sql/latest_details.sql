-- Each film's latest final answer.
SELECT * EXCLUDE (response_id, fetched_at)
FROM {{final_answers}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
