-- The current plant-hours that have a reading and a plan, with the difference.
-- uses: plant_hour_current
SELECT
    *, date_trunc('month', value_date)::DATE AS month_start, real_value - coordinated_value AS miss
FROM plant_hour_current
WHERE real_value IS NOT NULL AND coordinated_value IS NOT NULL
