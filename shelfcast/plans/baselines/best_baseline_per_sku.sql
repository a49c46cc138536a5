-- uses: train_test_split
WITH candidates AS (
    SELECT *,
           unnest([1, 2, 3, 4]) AS place,
           unnest(['lag_1', 'lag_2', 'lag_4', 'roll_mean_4']) AS predictor,
           unnest([lag_1, lag_2, lag_4, roll_mean_4]) AS predicted
    FROM train_test_split
)
SELECT sku_id, predictor,
       avg(abs(weekly_units - predicted)) FILTER (split_name = 'train') AS train_mae,
       avg(abs(weekly_units - predicted)) FILTER (split_name = 'test') AS test_mae,
       avg(abs(weekly_units - lag_1)) FILTER (split_name = 'test') AS naive_test_mae
FROM candidates
GROUP BY sku_id, place, predictor
HAVING train_mae IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY train_mae, place) = 1
