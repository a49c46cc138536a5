-- uses: demand_features, clean_stock
WITH RECURSIVE weeks AS (
    SELECT sku_id, weekly_units, ceil(6 * roll_mean_4)::BIGINT AS target,
           row_number() OVER (PARTITION BY sku_id ORDER BY date) AS n
    FROM demand_features
    WHERE lag_4 IS NOT NULL
), leads AS (
    SELECT sku_id, ceil(arg_max(lead_time_days, date) / 7)::INT AS lead_weeks
    FROM clean_stock
    WHERE lead_time_days > 0
    GROUP BY sku_id
), replay AS (
    SELECT sku_id, 0::BIGINT AS n, target AS on_hand, 0::BIGINT AS on_order,
           []::BIGINT[] AS orders, 0::BIGINT AS lost
    FROM weeks
    WHERE n = 1
    UNION ALL
    SELECT sku_id, n, greatest(balance, 0), on_order - received + ordered,
           list_append(orders, ordered), greatest(-balance, 0)
    FROM (
        SELECT r.sku_id, w.n, on_order, orders,
               if(w.n > lead_weeks, orders[w.n - lead_weeks], 0) AS received,
               greatest(target - on_hand - on_order, 0) AS ordered,
               on_hand + received - weekly_units AS balance
        FROM replay r
        JOIN leads USING (sku_id)
        JOIN weeks w ON w.sku_id = r.sku_id AND w.n = r.n + 1
    )
), outcomes AS (
    SELECT sku_id,
           sum(lost)::BIGINT AS lost_units,
           (count(*) FILTER (lost > 0))::INT AS stockout_weeks,
           (count(*) FILTER (orders[n] > 0))::INT AS n_orders,
           sum(orders[n])::BIGINT AS ordered_units,
           avg(on_hand) AS mean_on_hand
    FROM replay
    WHERE n > 0
    GROUP BY sku_id
)
SELECT *, 1 - lost_units / nullif(demand_units, 0) AS fill_rate
FROM (
    SELECT sku_id, count(*)::INT AS n_weeks, sum(weekly_units)::BIGINT AS demand_units
    FROM weeks
    GROUP BY sku_id
)
LEFT JOIN leads USING (sku_id)
LEFT JOIN outcomes USING (sku_id)
