-- The non-blank lines of all CSV files with their fields. The first of a file is its header.
WITH files AS (
    SELECT *, ';' AS mark, regexp_extract(file_path, '^[^/]*/[^/]*') AS folder FROM plant_files
    UNION ALL
    SELECT *, ',' AS mark, regexp_extract(file_path, '^[^/]*') AS folder FROM yearly_files
),
split AS (
    SELECT *, string_split(regexp_replace(csv_text, '^\x{FEFF}', ''), chr(10)) AS texts FROM files
),
lines AS (
    SELECT
        file_path, modification_date, mark, folder,
        generate_subscripts(texts, 1) AS line_number,
        regexp_replace(unnest(texts), '\r$', '') AS raw_line
    FROM split
)
SELECT
    *,
    line_number = min(line_number) OVER (PARTITION BY mark, file_path) AS is_header,
    [
        regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(
            mark || raw_line, mark || '((?:"[^"]*"?|[^"' || mark || '])*)', 1
        )
    ] AS fields
FROM lines
WHERE raw_line <> ''
