-- Stretches of hours without a reading between two readings.
-- uses: metered_hours
SELECT
    plant_name,
    previous + INTERVAL 1 HOUR AS gap_start,
    value_date - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', previous, value_date) - 1 AS missing_hours
FROM (
    SELECT *, lag(value_date) OVER (PARTITION BY plant_name ORDER BY value_date) AS previous
    FROM metered_hours
)
WHERE missing_hours > 0
