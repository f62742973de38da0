-- Rows of the yearly feeds and the increase tables whose entity the dimension lacks.
-- uses: reduced_yearly_rows, gold_increase_consumption, gold_increase_production
WITH checked AS (
    SELECT unnest([
        'hydropower_consumption', 'renewable_energy_consumption', 'installed_solar',
        'modern_renewable_prod', 'share_electricity_renewable',
        'gold_increase_consumption', 'gold_increase_production'
    ]) AS table_name
),
children AS (
    SELECT feed AS child, sha1(entity) AS child_key FROM reduced_yearly_rows
    UNION ALL SELECT 'gold_increase_consumption', hash_key FROM gold_increase_consumption
    UNION ALL SELECT 'gold_increase_production', hash_key FROM gold_increase_production
)
SELECT
    table_name,
    count(child) AS row_count,
    count(child) - count(child_key) AS null_key_rows,
    count(child_key) FILTER (hash_key IS NULL) AS orphan_rows,
    count(DISTINCT child_key) FILTER (hash_key IS NULL) AS orphan_keys
FROM checked
LEFT JOIN children ON child = table_name
LEFT JOIN silver_dim_country ON hash_key = child_key
GROUP BY table_name
