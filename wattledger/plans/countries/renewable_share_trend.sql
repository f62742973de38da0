-- The linear trend of the renewable share from 2010 to 2019, projected to 2030.
-- uses: entity_year_current
SELECT
    entity,
    count(*) AS year_count,
    regr_slope(renewables, year) AS slope,
    least(greatest(regr_intercept(renewables, year - 2030), 0), 100) AS projected_share
FROM entity_year_current
WHERE year BETWEEN 2010 AND 2019 AND renewables BETWEEN 0 AND 100
GROUP BY entity
HAVING count(*) >= 3
