-- The genre responses that hold an array.
SELECT *
FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.genres') AS entries FROM genre_payloads)
WHERE http_status = 200 AND json_type(entries) = 'ARRAY'
