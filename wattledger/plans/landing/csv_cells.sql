-- One row per CSV line and header field, with the field read as each type. Headers give nulls.
-- uses: csv_lines
WITH headers AS (
    SELECT
        mark, file_path, len(fields) AS header_size,
        generate_subscripts(fields, 1)::INT AS column_position, lower(unnest(fields)) AS column_name
    FROM csv_lines
    WHERE is_header
),
cells AS (
    SELECT
        * EXCLUDE (fields),
        len(fields) AS line_size,
        CASE WHEN NOT is_header THEN nullif(fields[column_position], '') END AS field,
        column_position = min(column_position) OVER (PARTITION BY mark, file_path, column_name)
            AS first_of_name
    FROM csv_lines
    JOIN headers USING (mark, file_path)
)
SELECT
    *,
    CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS INT) END AS as_int,
    CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS BIGINT) END AS as_bigint,
    CASE
        WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE)
    END AS as_double,
    CASE
        WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(field AS TIMESTAMP)
    END AS as_timestamp
FROM cells
