-- Every text that a raw measure holds and that is a decimal number, as a double and as an exact integer.
WITH texts AS (
    SELECT DISTINCT unnest([budget, revenue, runtime, vote_count, vote_average, popularity]) AS text
    FROM raw_films
), parts AS (
    SELECT text,
           regexp_extract(text, '^ *([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *$',
                          ['sign', 'whole', 'fraction', 'exponent']) AS p
    FROM texts
), scaled AS (
    SELECT text, p.sign AS sign, trim(p.whole || p.fraction, '0') AS digits,
           coalesce(try_cast(p.exponent AS DOUBLE), 0) + length(p.whole)
               - length(rtrim(p.whole || p.fraction, '0')) AS zeros
    FROM parts
    WHERE p.whole || p.fraction <> ''
)
SELECT text,
       CASE WHEN isfinite(try_cast(trim(text) AS DOUBLE)) THEN try_cast(trim(text) AS DOUBLE) END AS real_value,
       CASE WHEN digits = '' THEN 0
            WHEN zeros BETWEEN 0 AND 19 THEN try_cast(sign || digits || repeat('0', zeros::INT) AS BIGINT)
       END AS whole_value
FROM scaled
