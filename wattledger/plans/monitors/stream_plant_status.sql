-- Each plant's newest reading, and whether it lies over a day behind the newest of all.
-- uses: plant_readings
SELECT
    plant_name,
    count(*) AS readings,
    min(value_date) AS first_hour,
    max(value_date) AS last_hour,
    last(value ORDER BY value_date, modification_date, record_source, value) AS latest_value,
    max(value_date) < max(max(value_date)) OVER () - INTERVAL 24 HOURS AS silent
FROM plant_readings
WHERE feed = 'real' AND value_date IS NOT NULL AND value IS NOT NULL
GROUP BY plant_name
