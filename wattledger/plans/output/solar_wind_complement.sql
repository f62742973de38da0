-- Per month, the spread of both fleets' summed output against the sum of their spreads.
-- uses: parsed_plant_rows
WITH metered AS (
    SELECT *
    FROM parsed_plant_rows
    WHERE feed = 'real' AND plant_name IS NOT NULL AND value_date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY plant_name, value_date
        ORDER BY modification_date DESC, file_path DESC, value DESC, resource DESC
    ) = 1
),
fleets AS (
    SELECT
        value_date,
        sum(value) FILTER (resource = 'solar') AS solar,
        sum(value) FILTER (resource = 'eolic') AS wind
    FROM metered
    GROUP BY 1
)
SELECT
    date_trunc('month', value_date)::DATE AS month_start,
    count(*) AS hour_count,
    avg(solar + wind) AS mean_mwh,
    min(solar + wind) AS least_mwh,
    CASE
        WHEN stddev_pop(solar) + stddev_pop(wind) > 1e-9
        THEN 1 - stddev_pop(solar + wind) / (stddev_pop(solar) + stddev_pop(wind))
    END AS smoothing
FROM fleets
WHERE solar + wind IS NOT NULL
GROUP BY 1
