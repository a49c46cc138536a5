-- uses: train_test_split, weekly_demand
WITH predictions AS (
    SELECT season_lag,
           t.weekly_units AS actual,
           w.weekly_units AS earlier,
           coalesce(
               w.weekly_units,
               (SELECT avg(weekly_units) FROM train_test_split WHERE split_name = 'train')
           ) AS predicted
    FROM (SELECT *, unnest([1, 2, 4, 13, 52]) AS season_lag FROM train_test_split) t
    LEFT JOIN weekly_demand w ON w.sku_id = t.sku_id AND w.date = t.date - 7 * season_lag
    WHERE split_name = 'test'
)
SELECT season_lag,
       count(actual) AS test_rows,
       count(actual) - count(earlier) AS fallback_rows,
       sum(abs(actual - predicted)) / nullif(sum(actual) FILTER (predicted IS NOT NULL), 0) AS wape,
       avg(predicted - actual) AS bias
FROM (VALUES (1), (2), (4), (13), (52)) AS lags (season_lag)
LEFT JOIN predictions USING (season_lag)
GROUP BY season_lag
