-- Each entity's renewable share against the world's, with its rank and the places gained.
-- uses: entity_year_current
WITH ranked AS (
    SELECT
        entity, year, renewables,
        rank() OVER (PARTITION BY year ORDER BY renewables DESC) AS place
    FROM entity_year_current
    WHERE renewables IS NOT NULL AND entity <> 'world'
)
SELECT
    ranked.entity, ranked.year, ranked.renewables,
    ranked.renewables - world.renewables AS vs_world,
    ranked.place AS share_rank,
    earlier.place - ranked.place AS places_gained
FROM ranked
LEFT JOIN entity_year_current AS world ON world.entity = 'world' AND world.year = ranked.year
LEFT JOIN ranked AS earlier ON earlier.entity = ranked.entity AND earlier.year + 1 = ranked.year
