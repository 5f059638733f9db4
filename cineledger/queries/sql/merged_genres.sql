-- The genre table as the merge would leave it, and whether that is refused.
WITH merged AS (
    SELECT coalesce(r.id, g.genre_id) AS genre_id, coalesce(r.name, g.name) AS name,
           CASE WHEN g.genre_id IS NULL THEN 'inserted' WHEN r.name <> g.name THEN 'renamed'
                ELSE 'unchanged' END AS outcome
    FROM raw_genres r
    FULL JOIN genres g ON g.genre_id = r.id
)
SELECT *, (SELECT count(*) > count(DISTINCT name) FROM merged) AS refused FROM merged
