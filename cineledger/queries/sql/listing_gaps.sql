-- Missing pages per listing.
WITH ends AS (
    SELECT request_year, listing_id,
           coalesce(min(page_no) FILTER (page_no >= total_pages),
                    least(coalesce(arg_max(total_pages, page_no), 1), 500))::INT AS last_page,
           coalesce(bool_or(total_pages > 500), false) AS capped
    FROM (SELECT DISTINCT request_year, listing_id FROM discover_pages)
    LEFT JOIN {{usable_pages}} USING (request_year, listing_id)
    GROUP BY request_year, listing_id
)
SELECT request_year, listing_id, last_page, (count(*) FILTER (response_id IS NULL))::INT AS n_missing,
       (min(page_no) FILTER (response_id IS NULL))::INT AS first_missing, capped
FROM (SELECT *, unnest(range(1, last_page + 1)) AS page_no FROM ends)
LEFT JOIN {{usable_pages}} USING (request_year, listing_id, page_no)
GROUP BY ALL
