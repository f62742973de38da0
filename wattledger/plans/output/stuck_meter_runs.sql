-- Stretches of at least four consecutive hours with the same positive reading.
-- uses: metered_hours
SELECT
    plant_name, min(value_date) AS run_start, max(value_date) AS run_end, count(*) AS hour_count,
    real_value
FROM (
    SELECT
        *,
        value_date
        - to_hours(row_number() OVER (PARTITION BY plant_name, real_value ORDER BY value_date))
            AS run
    FROM metered_hours
    WHERE real_value > 0
)
GROUP BY plant_name, real_value, run
HAVING count(*) >= 4
