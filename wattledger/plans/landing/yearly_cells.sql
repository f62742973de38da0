-- The cells of the files in the five yearly folders.
-- uses: csv_cells
SELECT *
FROM csv_cells
WHERE mark = ',' AND first_of_name AND folder <> file_path AND folder IN (
    'hydropower_consumption', 'renewable_energy_consumption', 'installed_solar',
    'modern_renewable_prod', 'share_electricity_renewable'
)
