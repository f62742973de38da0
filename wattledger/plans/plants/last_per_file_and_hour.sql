-- Of each feed, the last delivered reading per spelling, file and hour.
-- uses: plant_readings
SELECT * EXCLUDE (modification_date)
FROM plant_readings
QUALIFY row_number() OVER (
    PARTITION BY feed, hash_key, record_source, value_date
    ORDER BY modification_date DESC, value DESC NULLS LAST, resource DESC
) = 1
