-- Every delivery behind the raw rows.
-- uses: plant_rows, yearly_rows
WITH copies AS (
    SELECT *, count(*) AS copies
    FROM (
        SELECT * REPLACE ('plant_' || feed AS feed) FROM plant_rows
        UNION ALL BY NAME
        SELECT * FROM yearly_rows
    )
    GROUP BY ALL
)
SELECT
    feed AS table_name,
    file_path,
    modification_date,
    sum(copies)::BIGINT AS row_count,
    row_count - count(*) AS repeated_rows,
    row_number() OVER (PARTITION BY feed, file_path ORDER BY modification_date)::INT
        AS delivery_number,
    modification_date = max(modification_date) OVER (PARTITION BY feed, file_path) AS is_latest
FROM copies
GROUP BY feed, file_path, modification_date
