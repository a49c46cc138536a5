-- uses: weekly_demand
WITH RECURSIVE levels AS (
    SELECT sku_id, unnest([10, 25, 50]) AS weight_pct, min(date) AS date, 1 AS n_weeks,
           arg_min(weekly_units, date)::DOUBLE AS level, 0::DOUBLE AS errors
    FROM weekly_demand
    GROUP BY sku_id
    UNION ALL
    SELECT l.sku_id, weight_pct, w.date, n_weeks + 1,
           level + weight_pct / 100 * (weekly_units - level), errors + abs(weekly_units - level)
    FROM levels l
    JOIN weekly_demand w ON w.sku_id = l.sku_id AND w.date = l.date + 7
)
SELECT sku_id, weight_pct, date + 7 AS date, n_weeks, level AS forecast,
       errors / nullif(n_weeks - 1, 0) AS mae
FROM levels
QUALIFY n_weeks = max(n_weeks) OVER (PARTITION BY sku_id)
