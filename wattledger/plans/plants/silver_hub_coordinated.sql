-- The hub of plans: the last delivered row of each spelling.
-- uses: plant_readings
SELECT * EXCLUDE (feed, modification_date)
FROM plant_readings
WHERE feed = 'coordinated'
QUALIFY row_number() OVER (
    PARTITION BY hash_key
    ORDER BY modification_date DESC, value_date DESC NULLS LAST, record_source DESC,
        value DESC NULLS LAST, resource DESC
) = 1
