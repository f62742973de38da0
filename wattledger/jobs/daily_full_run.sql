-- The number of rows in each of the 26 tables, from the landed files alone.
-- uses: bronze_plant_ingest as plant_rows, bronze_yearly_ingest as yearly_rows
-- uses: silver_link_measure, gold_monthly_measure, gold_weekly_measure
-- uses: gold_different_real_coordinated
-- uses: gold_increase_consumption, gold_increase_production, gold_different_chile
WITH folders AS (
    SELECT unnest([
        'solar/real', 'solar/coor', 'solar/reducciones',
        'eolic/real', 'eolic/coor', 'eolic/reducciones',
        'hydropower_consumption', 'renewable_energy_consumption', 'installed_solar',
        'modern_renewable_prod', 'share_electricity_renewable'
    ]) AS dataset
),
derived (dataset, row_count) AS (
    SELECT 'silver_hub_plant', count(*) FROM silver_hub_plant
    UNION ALL SELECT 'silver_hub_reductions', count(*) FROM silver_hub_reductions
    UNION ALL SELECT 'silver_hub_coordinated', count(*) FROM silver_hub_coordinated
    UNION ALL SELECT 'silver_link_measure', count(*) FROM silver_link_measure
    UNION ALL SELECT 'silver_sat_measure', count(*) FROM silver_sat_measure
    UNION ALL SELECT 'silver_dim_country', count(*) FROM silver_dim_country
    UNION ALL SELECT 'silver_fact_energy_consumption', count(*) FROM silver_fact_energy_consumption
    UNION ALL SELECT 'silver_fact_energy_production', count(*) FROM silver_fact_energy_production
    UNION ALL SELECT 'gold_monthly_measure', count(*) FROM gold_monthly_measure
    UNION ALL SELECT 'gold_daily_measure', count(*) FROM gold_daily_measure
    UNION ALL SELECT 'gold_weekly_measure', count(*) FROM gold_weekly_measure
    UNION ALL
    SELECT 'gold_different_real_coordinated', count(*) FROM gold_different_real_coordinated
    UNION ALL SELECT 'gold_increase_consumption', count(*) FROM gold_increase_consumption
    UNION ALL SELECT 'gold_increase_production', count(*) FROM gold_increase_production
    UNION ALL SELECT 'gold_different_chile', count(*) FROM gold_different_chile
)
SELECT dataset, 'bronze' AS layer, count(file_path) AS row_count
FROM folders
LEFT JOIN (SELECT file_path FROM plant_rows UNION ALL SELECT file_path FROM yearly_rows)
    ON starts_with(file_path, dataset || '/')
GROUP BY dataset
UNION ALL
SELECT dataset, split_part(dataset, '_', 1), row_count FROM derived
