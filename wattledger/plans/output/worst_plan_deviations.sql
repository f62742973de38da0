-- The ten largest deviations per resource and day.
-- uses: plan_errors
SELECT
    resource,
    value_date::DATE AS record_day,
    row_number() OVER (
        PARTITION BY resource, value_date::DATE
        ORDER BY abs(round(miss, 6)) DESC, plant_name, value_date
    )::INT AS deviation_rank,
    plant_name, value_date, real_value, coordinated_value, round(miss, 6) AS deviation
FROM plan_errors
QUALIFY deviation_rank <= 10
