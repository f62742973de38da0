-- The entity-years that some but not all of a fact's feeds hold.
-- uses: reduced_yearly_rows, silver_dim_country
WITH needs (fact, feed) AS (
    VALUES
        ('consumption', 'renewable_energy_consumption'),
        ('consumption', 'hydropower_consumption'),
        ('production', 'installed_solar'),
        ('production', 'modern_renewable_prod'),
        ('production', 'share_electricity_renewable')
),
held AS (
    SELECT fact, entity, year, list(feed) AS feeds, count(*) AS stranded_rows
    FROM reduced_yearly_rows
    JOIN needs USING (feed)
    SEMI JOIN silver_dim_country USING (entity)
    WHERE year < 2100
    GROUP BY 1, 2, 3
)
SELECT fact, entity, year, feed AS missing_feed, stranded_rows
FROM held
JOIN needs USING (fact)
WHERE NOT list_contains(feeds, feed)
