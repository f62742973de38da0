-- The pairs of consumption rows with one entity of the dimension and one year, whatever the year.
-- uses: reduced_yearly_rows, silver_dim_country
SELECT
    hash_key, year, sha1(entity || '|' || year) AS diff_hash, hydro.electricity_from_hydro,
    used.geo_biomass_other, used.solar_generation, used.wind_generation, used.hydro_generation
FROM silver_dim_country
JOIN reduced_yearly_rows AS used USING (entity)
JOIN reduced_yearly_rows AS hydro USING (entity, year)
WHERE used.feed = 'renewable_energy_consumption' AND hydro.feed = 'hydropower_consumption'
