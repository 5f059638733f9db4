-- What became of the candidates of each year.
SELECT coalesce(year::VARCHAR, 'total') AS year_label, count(c.id) AS candidates,
       count(c.id) FILTER (d.id IS NULL) AS no_detail,
       count(*) FILTER (http_status = 404) AS not_found,
       count(*) FILTER (http_status = 200 AND (coalesce(budget, 0) = 0 OR coalesce(revenue, 0) = 0)) AS no_money,
       count(*) FILTER (http_status = 200 AND budget <> 0 AND revenue <> 0) AS kept
FROM range(2000, 2027) AS years (year)
LEFT JOIN {{candidate_films}} c ON request_year = year
LEFT JOIN {{latest_details}} d ON d.id = c.id
GROUP BY ROLLUP (year)
