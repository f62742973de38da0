-- The triples of production rows with one entity of the dimension and one year, whatever the year.
-- uses: reduced_yearly_rows, silver_dim_country
SELECT
    hash_key, year, sha1(entity || '|' || year) AS diff_hash, solar.solar_capacity,
    made.electricity_from_wind, made.electricity_from_hydro, made.electricity_from_solar,
    made.other_renewables_including_bioenergy, shares.renewables
FROM silver_dim_country
JOIN reduced_yearly_rows AS solar USING (entity)
JOIN reduced_yearly_rows AS made USING (entity, year)
JOIN reduced_yearly_rows AS shares USING (entity, year)
WHERE solar.feed = 'installed_solar'
    AND made.feed = 'modern_renewable_prod'
    AND shares.feed = 'share_electricity_renewable'
