-- uses: demand_features
SELECT * EXCLUDE (naive_pred),
       CASE WHEN date <= max(date) OVER () - 42 THEN 'train' ELSE 'test' END AS split_name
FROM demand_features
WHERE COLUMNS(*) IS NOT NULL
