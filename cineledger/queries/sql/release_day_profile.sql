-- Films per release date of the current year.
SELECT release_date, count(*) AS n, min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM films
WHERE release_year = 2026
GROUP BY ALL
