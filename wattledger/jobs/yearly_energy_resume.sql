-- The consumption increases over earlier and landed rows together.
-- uses: earlier_and_landed_yearly_rows as yearly_rows, gold_increase_consumption
SELECT * FROM gold_increase_consumption
