-- Counts of readings per feed, resource and day of measurement.
-- uses: plant_readings
SELECT
    feed,
    resource,
    value_date::DATE AS record_day,
    count(*) AS readings,
    count(*) - count(value) AS null_values,
    count(*) FILTER (value < 0) AS negative_values,
    max(value) AS peak_value,
    max(modification_date) AS last_arrival
FROM plant_readings
GROUP BY 1, 2, 3
