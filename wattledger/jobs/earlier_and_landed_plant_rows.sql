-- The rows of the plant tables together with those of the plant files.
-- uses: plant_rows as earlier_plant_rows, bronze_plant_ingest
SELECT * FROM earlier_plant_rows UNION ALL BY NAME SELECT * FROM bronze_plant_ingest
