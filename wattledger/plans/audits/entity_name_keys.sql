-- Each entity spelling with its reduced name and key.
-- uses: reduced_yearly_rows
SELECT
    raw_entity,
    entity AS reduced_name,
    sha1(entity) AS hash_key,
    NOT regexp_matches(entity, '[0-9]') AS in_dimension,
    count(*) AS row_count,
    count(*) OVER (PARTITION BY entity) AS spellings
FROM reduced_yearly_rows
WHERE raw_entity IS NOT NULL
GROUP BY raw_entity, entity
