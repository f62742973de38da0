-- The plant-hours whose hub rows combine in more than one way.
-- uses: silver_sat_measure
WITH hub_rows AS (
    SELECT plant_name, value_date, 'real' AS hub FROM silver_hub_plant
    UNION ALL SELECT plant_name, value_date, 'reductions' FROM silver_hub_reductions
    UNION ALL SELECT plant_name, value_date, 'coordinated' FROM silver_hub_coordinated
),
counted AS (
    SELECT
        plant_name,
        value_date,
        count(*) FILTER (hub = 'real') AS real_rows,
        count(*) FILTER (hub = 'reductions') AS reduction_rows,
        count(*) FILTER (hub = 'coordinated') AS coordinated_rows,
        greatest(real_rows, 1) * greatest(reduction_rows, 1) * greatest(coordinated_rows, 1)
            AS combinations
    FROM hub_rows
    GROUP BY 1, 2
),
kept AS (
    SELECT
        coalesce(real_name, reduction_name, coordinated_name) AS plant_name,
        record_date AS value_date,
        count(*) AS satellite_rows
    FROM silver_sat_measure
    GROUP BY 1, 2
)
SELECT * FROM counted JOIN kept USING (plant_name, value_date) WHERE combinations > 1
