-- The stored genres after the main job.
SELECT genre_id, name FROM {{upsert_genres}} JOIN {{load_conditions}} ON gate_passes
UNION ALL
SELECT genre_id, name FROM genres JOIN {{load_conditions}} ON NOT gate_passes
