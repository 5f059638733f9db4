-- Every listed film and why it is no candidate, if it is none.
SELECT request_year, listing_id, page_no, result_pos, id, title, release_date, vote_count, excluded_by
FROM {{listed_films}}
