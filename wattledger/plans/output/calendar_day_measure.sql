-- Averages per plant and calendar day.
-- uses: plant_hour_current
SELECT
    plant_name,
    value_date::DATE AS record_day,
    coalesce(avg(real_value), 0) AS avg_real,
    coalesce(avg(reduction_value), 0) AS avg_reductions,
    coalesce(avg(coordinated_value), 0) AS avg_coordinated,
    avg_real - avg_coordinated AS diff_real_coordinated,
    count(real_value) AS real_hours,
    count(reduction_value) AS reduction_hours,
    count(coordinated_value) AS coordinated_hours
FROM plant_hour_current
GROUP BY 1, 2
