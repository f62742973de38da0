-- The plant hub of each file's latest delivery alone.
-- uses: plant_readings
SELECT * EXCLUDE (feed, modification_date)
FROM plant_readings
SEMI JOIN (
    SELECT file_path AS record_source, max(modification_date) AS modification_date
    FROM plant_real
    GROUP BY 1
) USING (record_source, modification_date)
WHERE feed = 'real'
QUALIFY row_number() OVER (
    PARTITION BY hash_key, record_source, value_date ORDER BY value DESC NULLS LAST, resource DESC
) = 1
