-- The stored films after the main job.
SELECT f.* FROM {{upsert_films}} f JOIN {{load_conditions}} ON gate_passes AND all_accepted
UNION ALL
SELECT f.* FROM films f JOIN {{load_conditions}} ON NOT (gate_passes AND all_accepted)
