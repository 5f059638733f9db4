-- The listed films that meet the request, with all their fields.
SELECT * EXCLUDE (excluded_by) FROM {{listed_films}} WHERE excluded_by IS NULL
