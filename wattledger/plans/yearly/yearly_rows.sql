-- The raw rows of the five yearly feeds.
SELECT 'hydropower_consumption' AS feed, * FROM hydropower_consumption
UNION ALL BY NAME
SELECT 'renewable_energy_consumption' AS feed, * FROM renewable_energy_consumption
UNION ALL BY NAME
SELECT 'installed_solar' AS feed, * FROM installed_solar
UNION ALL BY NAME
SELECT 'modern_renewable_prod' AS feed, * FROM modern_renewable_prod
UNION ALL BY NAME
SELECT 'share_electricity_renewable' AS feed, * FROM share_electricity_renewable
