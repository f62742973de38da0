-- The hub of metered output.
-- uses: last_per_file_and_hour
SELECT * EXCLUDE (feed) FROM last_per_file_and_hour WHERE feed = 'real'
