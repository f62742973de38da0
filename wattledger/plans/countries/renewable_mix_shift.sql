-- The split of renewable production by source, and changes of the leading source.
-- uses: entity_year_current
WITH amounts AS (
    SELECT
        entity,
        year,
        greatest(electricity_from_wind, 0) AS wind,
        greatest(electricity_from_hydro, 0) AS hydro,
        greatest(electricity_from_solar, 0) AS solar,
        greatest(other_renewables_including_bioenergy, 0) AS other,
        wind + hydro + solar + other AS total_twh,
        CASE greatest(wind, hydro, solar, other)
            WHEN wind THEN 'wind' WHEN hydro THEN 'hydro' WHEN solar THEN 'solar' ELSE 'other'
        END AS leading_source
    FROM entity_year_current
)
SELECT
    entity,
    year,
    total_twh,
    100 * wind / total_twh AS wind_percentage,
    100 * hydro / total_twh AS hydro_percentage,
    100 * solar / total_twh AS solar_percentage,
    100 * other / total_twh AS other_percentage,
    leading_source,
    coalesce(leading_source <> lag(leading_source) OVER (PARTITION BY entity ORDER BY year), false)
        AS lead_changed
FROM amounts
WHERE total_twh > 0
