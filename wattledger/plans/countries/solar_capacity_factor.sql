-- Solar production over what the capacity could give, with the year's median.
-- uses: entity_year_current
SELECT *, median(capacity_factor) OVER (PARTITION BY year) AS year_median
FROM (
    SELECT entity, year, electricity_from_solar / (8.76 * solar_capacity) AS capacity_factor
    FROM entity_year_current
    WHERE solar_capacity > 0 AND electricity_from_solar >= 0
)
