-- The rows that pass and fail each quality rule, from the landed files alone.
-- uses: bronze_plant_ingest as plant_rows, bronze_yearly_ingest as yearly_rows, expectation_metrics
SELECT * FROM expectation_metrics
