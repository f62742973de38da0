-- The rows of the yearly tables together with those of the yearly files.
-- uses: yearly_rows as earlier_yearly_rows, bronze_yearly_ingest
SELECT * FROM earlier_yearly_rows UNION ALL BY NAME SELECT * FROM bronze_yearly_ingest
