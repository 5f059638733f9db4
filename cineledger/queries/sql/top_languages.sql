-- The eight most frequent languages.
SELECT (row_number() OVER (ORDER BY count(*) DESC, original_language NULLS LAST))::INT AS rank_no,
       original_language, count(*) AS n
FROM films
GROUP BY original_language
QUALIFY rank_no <= 8
