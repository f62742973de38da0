-- The yearly rows with the entity reduced to its ASCII letters and digits.
-- uses: yearly_rows
SELECT
    * REPLACE (lower(regexp_replace(yearly_rows.entity, '[^a-zA-Z0-9]', '', 'g')) AS entity),
    yearly_rows.entity AS raw_entity
FROM yearly_rows
