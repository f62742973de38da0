-- Every value of each plant-hour with its time of validity.
-- uses: plant_readings
WITH deliveries AS (
    SELECT *
    FROM plant_readings
    WHERE feed = 'real' AND value_date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY plant_name, value_date, modification_date
        ORDER BY record_source DESC, value DESC
    ) = 1
),
changes AS (
    SELECT *
    FROM deliveries
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY plant_name, value_date ORDER BY modification_date)
)
SELECT
    plant_name, value_date, (row_number() OVER w)::INT AS version, value, record_source,
    modification_date AS valid_from, lead(modification_date) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY plant_name, value_date ORDER BY modification_date)
