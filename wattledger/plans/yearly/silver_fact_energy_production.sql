-- The production fact.
-- uses: production_matches
SELECT * REPLACE (year::SMALLINT AS year)
FROM production_matches
WHERE year BETWEEN -32768 AND 2099
