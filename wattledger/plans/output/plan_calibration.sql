-- The least-squares line from plan to meter per plant.
-- uses: plan_errors
WITH fits AS (
    SELECT
        plant_name,
        count(*) AS hour_count,
        count(DISTINCT coordinated_value) AS plans,
        count(DISTINCT real_value) AS readings,
        min(real_value) AS lowest,
        regr_slope(real_value, coordinated_value) AS rise,
        regr_intercept(real_value, coordinated_value) AS base,
        corr(real_value, coordinated_value) AS r
    FROM plan_errors
    GROUP BY 1
)
SELECT
    plant_name,
    hour_count,
    CASE WHEN plans > 1 THEN if(readings > 1, rise, 0) END AS slope,
    CASE WHEN plans > 1 THEN if(readings > 1, base, lowest) END AS intercept,
    CASE WHEN plans > 1 AND readings > 1 THEN r * r END AS r_squared
FROM fits
