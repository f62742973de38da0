-- The deviation from the plan, from the plant files alone.
-- uses: bronze_plant_ingest as plant_rows, gold_different_real_coordinated
SELECT * FROM gold_different_real_coordinated
