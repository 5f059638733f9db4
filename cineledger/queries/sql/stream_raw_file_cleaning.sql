-- The same films as the batch run.
SELECT * FROM {{clean_films}}
