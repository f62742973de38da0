-- A hub of plans that keeps every planned hour.
-- uses: last_per_file_and_hour
SELECT * EXCLUDE (feed) FROM last_per_file_and_hour WHERE feed = 'coordinated'
