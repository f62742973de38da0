-- The mean and exact quantiles per plant and hour of the day.
-- uses: metered_hours
SELECT
    plant_name,
    hour(value_date)::INT AS hour_of_day,
    count(*) AS day_count,
    avg(real_value) AS mean_value,
    quantile_cont(real_value, 0.1) AS p10,
    quantile_cont(real_value, 0.5) AS p50,
    quantile_cont(real_value, 0.9) AS p90
FROM metered_hours
GROUP BY 1, 2
