-- The summary over each film's latest update.
SELECT name AS genre_name, (year(release_date) // 10 * 10) || 's' AS decade, count(*) AS film_count,
       avg(vote_average) AS avg_vote_average, avg(revenue / budget) AS avg_roi,
       sum(revenue - budget)::BIGINT AS total_profit
FROM {{latest_updates}} u
JOIN raw_genres g ON list_contains(u.genre_ids, g.id)
WHERE release_date IS NOT NULL
GROUP BY ALL
