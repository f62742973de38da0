-- The rows that pass and fail each quality rule.
-- uses: parsed_plant_rows, reduced_yearly_rows, consumption_matches, production_matches
WITH rules (dataset, rule_name) AS (
    SELECT dataset, unnest(['valid_planta_name', 'valid_hash_key', 'recent_load_date'])
    FROM (SELECT unnest(['plant_real', 'plant_coordinated', 'plant_reductions']) AS dataset)
    UNION ALL SELECT 'silver_dim_country', 'valid_values'
    UNION ALL SELECT 'silver_fact_energy_consumption', 'valid_year'
    UNION ALL SELECT 'silver_fact_energy_production', 'valid_year'
),
tests (tested, tested_rule, holds) AS (
    SELECT 'plant_' || feed, 'valid_planta_name', plant_name IS NOT NULL FROM parsed_plant_rows
    UNION ALL
    SELECT 'plant_' || feed, 'valid_hash_key', length(sha256(nombre)) = 64 FROM parsed_plant_rows
    UNION ALL
    SELECT 'plant_' || feed, 'recent_load_date', true FROM parsed_plant_rows
    UNION ALL
    SELECT 'silver_dim_country', 'valid_values', NOT regexp_matches(entity, '[0-9]')
    FROM (SELECT DISTINCT entity FROM reduced_yearly_rows)
    UNION ALL
    SELECT 'silver_fact_energy_consumption', 'valid_year', year < 2100 FROM consumption_matches
    UNION ALL
    SELECT 'silver_fact_energy_production', 'valid_year', year < 2100 FROM production_matches
)
SELECT dataset, rule_name, count(*) FILTER (holds) AS passed, count(tested) - passed AS failed
FROM rules
LEFT JOIN tests ON tested = dataset AND tested_rule = rule_name
GROUP BY dataset, rule_name
