-- The count, mean and peak of the 168 hours that end with each metered hour.
-- uses: metered_hours
SELECT
    plant_name,
    value_date,
    count(*) OVER w AS hour_count,
    avg(real_value) OVER w AS mean_value,
    max(real_value) OVER w AS peak_value
FROM metered_hours
WINDOW w AS (
    PARTITION BY plant_name
    ORDER BY value_date
    RANGE BETWEEN INTERVAL 167 HOURS PRECEDING AND CURRENT ROW
)
