-- Per plant and month, the planned hours in which it delivered nothing without an ordered cut.
-- uses: plant_hour_current
WITH planned AS (
    SELECT *, real_value <= 0 AND coalesce(reduction_value, 0) <= 0 AS is_down
    FROM plant_hour_current
    WHERE coordinated_value > 0
)
SELECT
    plant_name,
    date_trunc('month', value_date)::DATE AS month_start,
    count(*) AS planned_hours,
    count(*) - count(real_value) AS unmetered_hours,
    count(*) FILTER (is_down) AS down_hours,
    1 - down_hours / nullif(count(real_value), 0) AS availability,
    coalesce(sum(coordinated_value) FILTER (is_down), 0) AS lost_mwh
FROM planned
GROUP BY 1, 2
