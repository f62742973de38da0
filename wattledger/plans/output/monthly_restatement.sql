-- Monthly energy as closed at the start of 2025-01-02, and as it stands now.
-- uses: plant_readings, metered_hours
WITH closed AS (
    SELECT
        plant_name,
        value_date,
        last(value ORDER BY modification_date, record_source, value) AS closed_value
    FROM plant_readings
    WHERE feed = 'real' AND value IS NOT NULL AND modification_date < TIMESTAMP '2025-01-02'
    GROUP BY 1, 2
)
SELECT
    plant_name,
    date_trunc('month', value_date)::DATE AS month_start,
    coalesce(sum(closed_value), 0) AS closed_mwh,
    sum(real_value) AS current_mwh,
    count(*) FILTER (closed_value IS NULL) AS added_hours,
    count(*) FILTER (closed_value <> real_value) AS revised_hours
FROM metered_hours
LEFT JOIN closed USING (plant_name, value_date)
WHERE value_date < TIMESTAMP '2025-01-01'
GROUP BY 1, 2
