-- The first type that fits all values of each file's columns.
-- uses: csv_cells
SELECT
    file_path,
    column_position,
    column_name,
    CASE count(field)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        WHEN count(as_timestamp) FILTER (length(field) = 10) THEN 'date'
        WHEN count(as_timestamp) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(field) AS filled_fields
FROM csv_cells
GROUP BY 1, 2, 3
