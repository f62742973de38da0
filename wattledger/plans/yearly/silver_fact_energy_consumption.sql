-- The consumption fact.
-- uses: consumption_matches
SELECT * REPLACE (year::SMALLINT AS year)
FROM consumption_matches
WHERE year BETWEEN -32768 AND 2099
