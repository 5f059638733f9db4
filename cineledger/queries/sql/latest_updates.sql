-- Each film's latest valid update.
SELECT * FROM {{valid_updates}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, update_id DESC) = 1
