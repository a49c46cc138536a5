-- uses: stream_weekly_demand
WITH wanted AS (
    SELECT sku_id, max(date) + 7 AS next_week, unnest([1, 2, 3, 4]) AS back
    FROM stream_weekly_demand
    GROUP BY sku_id
    HAVING max(date) - min(date) >= 21
), recent AS (
    SELECT wanted.*, coalesce(weekly_units, 0)::DOUBLE AS units
    FROM wanted
    LEFT JOIN stream_weekly_demand w ON w.sku_id = wanted.sku_id AND w.date = next_week - 7 * back
)
SELECT sku_id,
       next_week AS date,
       max(units) FILTER (back = 1) AS lag_1,
       max(units) FILTER (back = 2) AS lag_2,
       max(units) FILTER (back = 4) AS lag_4,
       avg(units) AS roll_mean_4,
       stddev_samp(units) AS roll_std_4,
       weekofyear(next_week)::INT AS week_of_year,
       month(next_week)::INT AS month
FROM recent
GROUP BY sku_id, next_week
