-- Hourly totals per resource.
-- uses: plant_hour_current
WITH fleet AS (
    SELECT
        resource,
        value_date,
        count(*) AS plant_count,
        coalesce(sum(real_value), 0) AS real_mwh,
        coalesce(sum(coordinated_value), 0) AS planned_mwh,
        coalesce(sum(reduction_value), 0) AS reduced_mwh,
        coalesce(sum(real_value - coordinated_value), 0) AS imbalance_mwh
    FROM plant_hour_current
    GROUP BY 1, 2
)
SELECT fleet.*, fleet.real_mwh - earlier.real_mwh AS ramp_mwh
FROM fleet
LEFT JOIN fleet AS earlier
    ON earlier.resource = fleet.resource AND earlier.value_date = fleet.value_date - INTERVAL 1 HOUR
