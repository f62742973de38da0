-- The production increases, from the yearly files alone.
-- uses: bronze_yearly_ingest as yearly_rows, gold_increase_production
SELECT * FROM gold_increase_production
