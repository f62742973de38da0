-- The current plant-hours that have a reading.
-- uses: plant_hour_current
SELECT plant_name, value_date, real_value FROM plant_hour_current WHERE real_value IS NOT NULL
