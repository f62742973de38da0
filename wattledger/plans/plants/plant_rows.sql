-- The raw rows of the three plant feeds.
SELECT 'real' AS feed, * REPLACE (fecha::TIMESTAMP AS fecha) FROM plant_real
UNION ALL BY NAME
SELECT 'coordinated' AS feed, * FROM plant_coordinated
UNION ALL BY NAME
SELECT 'reductions' AS feed, * FROM plant_reductions
