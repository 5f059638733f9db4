-- The genres stored after the merge.
SELECT genre_id, name, outcome FROM {{merged_genres}} WHERE NOT refused
UNION ALL
SELECT genre_id, name, 'unchanged' FROM genres WHERE EXISTS (SELECT 1 FROM {{merged_genres}} WHERE refused)
