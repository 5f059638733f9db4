-- The size of each standing report.
SELECT 'verify' AS report_set, 'top_grossing' AS report, count(*) AS n_rows FROM {{top_grossing}}
UNION ALL SELECT 'verify', 'top_genres_by_roi', count(*) FROM {{top_genres_by_roi}}
UNION ALL SELECT 'verify', 'loved_but_lost', count(*) FROM {{loved_but_lost}}
UNION ALL SELECT 'verify', 'films_per_year', count(*) FROM {{films_per_year}}
UNION ALL SELECT 'verify', 'constraint_violations', count(*) FROM {{constraint_violations}}
UNION ALL SELECT 'summary', 'table_counts', count(*) FROM {{table_counts}}
UNION ALL SELECT 'summary', 'catalog_profile', count(*) FROM {{catalog_profile}}
UNION ALL SELECT 'summary', 'film_columns', count(*) FROM (DESCRIBE films)
UNION ALL SELECT 'summary', 'top_languages', count(*) FROM {{top_languages}}
UNION ALL SELECT 'summary', 'genre_coverage', count(*) FROM {{genre_coverage}}
UNION ALL SELECT 'recent', 'top_by_year', count(*) FROM {{top_by_year}}
UNION ALL SELECT 'recent', 'release_day_profile', count(*) FROM {{release_day_profile}}
