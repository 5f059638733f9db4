-- Stored rows that break a range check or lead nowhere.
SELECT count(*) FILTER (least(budget, revenue) <= 0 OR vote_count < 100) AS violating_films,
       count(*) FILTER (budget <= 0) AS bad_budget, count(*) FILTER (revenue <= 0) AS bad_revenue,
       count(*) FILTER (vote_count < 100) AS bad_vote_count,
       (SELECT count(*) FROM film_genres ANTI JOIN films USING (film_id)) AS links_without_film,
       (SELECT count(*) FROM film_genres ANTI JOIN genres USING (genre_id)) AS links_without_genre
FROM films
