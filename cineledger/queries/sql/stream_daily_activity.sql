-- The feed per day of event time.
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) FILTER (NOT late) AS n_updates,
       count(*) FILTER (NOT late AND update_id NOT IN (SELECT update_id FROM {{valid_updates}})) AS n_invalid,
       count(DISTINCT id) FILTER (NOT late) AS n_films, count(*) FILTER (late) AS n_late
FROM (SELECT DISTINCT *, epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000 AS late FROM film_updates)
GROUP BY fetch_date
