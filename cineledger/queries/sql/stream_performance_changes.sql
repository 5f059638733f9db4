-- Moves between flop, profitable and hit.
WITH readings AS (
    SELECT *, round_even(revenue / budget * 1000, 0) AS thousandths,
           CASE WHEN thousandths <= 1000 THEN 'Flop (<1x)' WHEN thousandths <= 2000 THEN 'Profitable (1-2x)'
                ELSE 'Hit (>=2x)' END AS performance
    FROM {{valid_updates}}
    WHERE epoch_us(landed_at) - epoch_us(fetched_at) <= 86400000000
    QUALIFY update_id = max(update_id) OVER (PARTITION BY id, fetched_at)
)
SELECT id AS tmdb_id, fetched_at AS changed_at,
       lag(performance) OVER (PARTITION BY id ORDER BY fetched_at) AS old_performance,
       performance AS new_performance, revenue
FROM readings
QUALIFY old_performance <> new_performance
