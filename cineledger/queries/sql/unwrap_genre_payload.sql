-- The lookup of the latest usable response.
WITH latest AS (
    SELECT from_json(entries, '[{"id": "BIGINT", "name": "VARCHAR"}]') AS entries
    FROM {{usable_genre_payloads}}
    ORDER BY fetched_at DESC, response_id DESC
    LIMIT 1
)
SELECT entry.id AS genre_id, arg_max(entry.name, place) AS name
FROM (SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM latest)
WHERE entry.id IS NOT NULL AND entry.name IS NOT NULL
GROUP BY entry.id
