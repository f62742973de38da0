-- How late each day's deliveries came.
-- uses: plant_readings
SELECT
    feed,
    resource,
    modification_date::DATE AS arrival_date,
    count(*) AS readings,
    count(*) FILTER (delay > 48) AS late_readings,
    count(DISTINCT record_source) FILTER (delay > 48) AS late_files,
    avg(delay) AS mean_delay_hours,
    max(delay) AS max_delay_hours,
    min(value_date) AS oldest_hour
FROM (
    SELECT *, (epoch_us(modification_date) - epoch_us(value_date)) / 3.6e9 AS delay
    FROM plant_readings
    WHERE value_date IS NOT NULL
)
GROUP BY 1, 2, 3
