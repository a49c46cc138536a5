-- uses: demand_features
SELECT sku_id, series, date,
       (row_number() OVER (PARTITION BY series ORDER BY date))::INT AS week_no,
       units, naive_pred
FROM (
    SELECT sku_id, 'actual' AS series, date, weekly_units::DOUBLE AS units, naive_pred
    FROM demand_features
    UNION ALL SELECT sku_id, 'forward', date, planned_units, NULL FROM demand_plan
)
WHERE sku_id = 'GEN-0000000'
