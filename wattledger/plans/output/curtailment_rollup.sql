-- Energy produced and lost per plant and month, with subtotals.
-- uses: plant_hour_current
SELECT
    CASE grouping(resource, month_start, plant_name)
        WHEN 0 THEN 'plant' WHEN 1 THEN 'month' WHEN 3 THEN 'resource' ELSE 'total'
    END AS grain,
    resource,
    month_start,
    plant_name,
    coalesce(sum(real_value), 0) AS real_mwh,
    coalesce(sum(reduction_value), 0) AS reduced_mwh,
    CASE WHEN real_mwh + reduced_mwh > 1e-9 THEN 100 * reduced_mwh / (real_mwh + reduced_mwh) END
        AS curtailed_percentage
FROM (SELECT *, date_trunc('month', value_date)::DATE AS month_start FROM plant_hour_current)
GROUP BY ROLLUP (resource, month_start, plant_name)
HAVING count(*) > 0
