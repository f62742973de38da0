-- Stretches of consecutive hours with a cut.
-- uses: plant_hour_current
SELECT
    plant_name,
    min(value_date) AS episode_start,
    max(value_date) AS episode_end,
    count(*) AS hour_count,
    sum(reduction_value) AS reduced_mwh,
    max(reduction_value) AS peak_mwh
FROM (
    SELECT
        *,
        value_date - to_hours(row_number() OVER (PARTITION BY plant_name ORDER BY value_date))
            AS episode
    FROM plant_hour_current
    WHERE reduction_value > 0
)
GROUP BY plant_name, episode
