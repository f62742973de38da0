-- Key values that repeat or hold a null in the dimension and the facts.
-- uses: silver_dim_country, silver_fact_energy_consumption, silver_fact_energy_production
WITH facts AS (
    SELECT 'silver_fact_energy_consumption' AS table_name, hash_key, year
    FROM silver_fact_energy_consumption
    UNION ALL
    SELECT 'silver_fact_energy_production', hash_key, year FROM silver_fact_energy_production
),
key_values AS (
    SELECT table_name, 'hash_key,year' AS key_name, hash_key, year FROM facts
    UNION ALL
    SELECT table_name, 'hash_key', hash_key, NULL FROM facts
    UNION ALL
    SELECT 'silver_dim_country', 'hash_key', hash_key, NULL FROM silver_dim_country
)
SELECT table_name, key_name, hash_key, year, count(*) AS row_count
FROM key_values
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1 OR hash_key IS NULL OR (key_name = 'hash_key,year' AND year IS NULL)
