-- uses: demand_features
WITH RECURSIVE steps AS (
    SELECT sku_id, date, 0 AS step, NULL::DOUBLE AS forecast, lag_1, lag_2, lag_4, roll_mean_4
    FROM demand_features
    WHERE lag_4 IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY sku_id)
    UNION ALL
    SELECT sku_id, date + 7, step + 1, units, units, lag_1, lag_2, (3 * roll_mean_4 + units) / 4
    FROM (
        SELECT *, greatest(0, lag_1 / 4 + lag_2 / 8 + lag_4 / 8 + roll_mean_4 / 2 - 1) AS units
        FROM steps
        WHERE step < 6
    )
)
SELECT sku_id, date, step, forecast FROM steps WHERE step > 0
