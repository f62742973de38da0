-- The plan's errors per plant and month.
-- uses: plan_errors
SELECT
    plant_name,
    month_start,
    count(*) AS hour_count,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    100 * sum(abs(miss)) / nullif(sum(abs(real_value)), 0) AS error_percentage
FROM plan_errors
GROUP BY 1, 2
