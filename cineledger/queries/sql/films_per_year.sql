-- Films per release year.
SELECT release_year, count(*) AS n FROM films GROUP BY ALL
