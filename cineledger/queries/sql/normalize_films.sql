-- Raw records as typed film rows.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
                THEN try_cast(release_date AS DATE) END AS released
    FROM raw_films
)
SELECT src_file, src_pos, id AS tmdb_id, imdb_id,
       CASE WHEN title IS NULL OR title = '' THEN original_title ELSE title END AS title,
       released AS release_date, year(released)::INT AS release_year,
       b.whole_value AS budget, r.whole_value AS revenue, t.whole_value AS runtime, c.whole_value AS vote_count,
       a.real_value AS vote_average, p.real_value AS popularity,
       nullif(substr(original_language, 1, 2), '') AS original_language
FROM dated
LEFT JOIN {{measure_values}} b ON b.text = dated.budget
LEFT JOIN {{measure_values}} r ON r.text = dated.revenue
LEFT JOIN {{measure_values}} t ON t.text = dated.runtime
LEFT JOIN {{measure_values}} c ON c.text = dated.vote_count
LEFT JOIN {{measure_values}} a ON a.text = dated.vote_average
LEFT JOIN {{measure_values}} p ON p.text = dated.popularity
