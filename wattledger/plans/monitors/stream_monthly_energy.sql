-- Each plant's metered energy per month.
-- uses: metered_hours
SELECT
    plant_name,
    date_trunc('month', value_date)::DATE AS month_start,
    count(*) AS hour_count,
    sum(real_value) AS real_mwh,
    avg(real_value) AS avg_real
FROM metered_hours
GROUP BY 1, 2
