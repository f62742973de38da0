-- Each file that gives a column of a yearly feed its first type or a wider one.
-- uses: yearly_cells
WITH files AS (
    SELECT
        folder AS feed, column_name, file_path, modification_date,
        CASE count(field)
            WHEN count(as_int) THEN 1 WHEN count(as_bigint) THEN 2 WHEN count(as_double) THEN 3
            ELSE 4
        END AS width
    FROM yearly_cells
    WHERE field IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT
    feed,
    column_name,
    ['int', 'bigint', 'double', 'string'][max(width) OVER earlier] AS old_type,
    ['int', 'bigint', 'double', 'string'][width] AS new_type,
    file_path,
    modification_date
FROM files
WINDOW earlier AS (
    PARTITION BY feed, column_name
    ORDER BY modification_date, file_path
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY width > coalesce(max(width) OVER earlier, 0)
