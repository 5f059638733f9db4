-- The main job's report.
SELECT if(gate_passes, 0, 2) AS exit_code,
       (SELECT count(*) FROM raw_films) AS extracted,
       (SELECT count(*) FROM {{clean_films}}) AS cleaned,
       (SELECT count(*) FROM {{film_genre_links}}) AS links,
       if(gate_passes AND all_accepted, (SELECT count(*) FROM {{clean_films}}), 0) AS loaded,
       (SELECT count(*) FROM {{films_after_run}}) AS stored_films,
       (SELECT count(*) FROM {{genres_after_run}}) AS stored_genres,
       (SELECT count(*) FROM {{links_after_run}}) AS stored_links,
       (SELECT count(*) FROM {{catalog_etl_csv_only}}) AS exported_films,
       if(gate_passes, (SELECT count(*) FROM {{genre_decade_summary}}), 0) AS summary_rows
FROM {{load_conditions}}
