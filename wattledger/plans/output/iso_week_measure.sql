-- Averages per plant and ISO week: to millionths, then half-even to hundredths.
-- uses: plant_hour_current
SELECT
    plant_name,
    isoyear(value_date)::INT AS iso_year,
    weekofyear(value_date)::INT AS iso_week,
    round_even(round(coalesce(avg(real_value), 0) * 1e6) / 1e4, 0) / 100 AS avg_real,
    round_even(round(coalesce(avg(reduction_value), 0) * 1e6) / 1e4, 0) / 100 AS avg_reductions,
    round_even(round(coalesce(avg(coordinated_value), 0) * 1e6) / 1e4, 0) / 100 AS avg_coordinated,
    avg_real - avg_coordinated AS diff_real_coordinated,
    count(real_value) AS real_hours,
    count(reduction_value) AS reduction_hours,
    count(coordinated_value) AS coordinated_hours
FROM plant_hour_current
GROUP BY 1, 2, 3
