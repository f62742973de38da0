-- Each hub reading minus the plant's previous one.
-- uses: silver_hub_plant
SELECT
    plant_name, value_date, record_source, hash_key, value,
    value - lag(value) OVER (
        PARTITION BY plant_name ORDER BY value_date NULLS FIRST, record_source, hash_key
    ) AS distance
FROM silver_hub_plant
