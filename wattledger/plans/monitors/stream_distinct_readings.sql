-- Each metered value of each plant-hour once.
-- uses: plant_readings
SELECT DISTINCT plant_name, value_date, value
FROM plant_readings
WHERE feed = 'real' AND value_date IS NOT NULL AND value IS NOT NULL
