-- The metered hours, with gaps of up to six hours filled on a straight line.
-- uses: metered_hours
WITH spans AS (
    SELECT
        *,
        date_diff('hour', value_date, lead(value_date) OVER w) AS span,
        lead(real_value) OVER w AS next_value
    FROM metered_hours
    WINDOW w AS (PARTITION BY plant_name ORDER BY value_date)
)
SELECT *, false AS estimated FROM metered_hours
UNION ALL
SELECT
    plant_name, value_date + to_hours(step),
    real_value + (next_value - real_value) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span BETWEEN 2 AND 7)
