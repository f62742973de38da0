-- The latest readable figure of each feed per plant and hour.
-- uses: plant_readings
WITH winners AS (
    SELECT *
    FROM plant_readings
    WHERE value_date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, plant_name, value_date
        ORDER BY modification_date DESC, record_source DESC, value DESC, resource DESC
    ) = 1
)
SELECT
    plant_name,
    value_date,
    arg_min(resource, list_position(['real', 'coordinated', 'reductions'], feed)) AS resource,
    max(value) FILTER (feed = 'real') AS real_value,
    max(value) FILTER (feed = 'coordinated') AS coordinated_value,
    max(value) FILTER (feed = 'reductions') AS reduction_value
FROM winners
GROUP BY 1, 2
