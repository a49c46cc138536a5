-- uses: demand_features
SELECT sku_id,
       count(*)::INT AS n_weeks,
       max(date) AS last_week,
       sum(weekly_units)::BIGINT AS actual_units,
       sum(abs(weekly_units - naive_pred)) / nullif(actual_units, 0) AS wape,
       avg(naive_pred - weekly_units) AS bias
FROM (
    SELECT * FROM demand_features
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY date > max(date) OVER (PARTITION BY sku_id) - 42
)
GROUP BY sku_id
