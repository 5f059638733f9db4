-- Every result up to the end of its listing, with the first way in which it misses the request.
WITH listed AS (
    SELECT request_year, listing_id, page_no, (generate_subscripts(results, 1) - 1)::INT AS result_pos,
           unnest(results) AS film
    FROM {{usable_pages}} p
    WHERE request_year BETWEEN 2000 AND 2026
      AND NOT EXISTS (SELECT 1 FROM {{usable_pages}} e
                      WHERE e.request_year = p.request_year AND e.listing_id = p.listing_id
                        AND e.page_no < p.page_no AND e.page_no >= e.total_pages)
)
SELECT request_year, listing_id, page_no, result_pos, film.*,
       CASE WHEN film.id IS NULL THEN 'no_id' WHEN coalesce(film.vote_count, 0) < 100 THEN 'few_votes'
            WHEN NOT starts_with(coalesce(film.release_date, ''), request_year::VARCHAR) THEN 'other_year'
            WHEN film.adult THEN 'adult' WHEN film.video THEN 'video' END AS excluded_by
FROM listed
