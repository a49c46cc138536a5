-- The test of three standard deviations is squared and multiplied out to whole numbers.
-- uses: demand_features
WITH sums AS (
    SELECT *,
           sum(weekly_units) OVER four AS total,
           sum(weekly_units::HUGEINT * weekly_units) OVER four AS squares
    FROM demand_features
    WINDOW four AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT sku_id, date, weekly_units, roll_mean_4, roll_std_4,
       (weekly_units - roll_mean_4) / roll_std_4 AS z_score
FROM sums
WHERE roll_std_4 IS NOT NULL
  AND 4 * squares > total * total
  AND (4 * weekly_units - total) * (4 * weekly_units - total) > 12 * (4 * squares - total * total)
