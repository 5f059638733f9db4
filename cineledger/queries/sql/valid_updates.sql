-- The distinct updates that would pass cleaning, with their UTC fetch date.
SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date
FROM film_updates
WHERE id IS NOT NULL AND title IS NOT NULL AND budget > 0 AND revenue > 0 AND vote_count >= 100
  AND coalesce(vote_average BETWEEN 0 AND 10, true) AND coalesce(year(release_date) BETWEEN 2000 AND 2026, true)
