-- uses: weekly_demand, latest_stock, actions
SELECT sku_id, horizon_demand, on_hand_units, on_order_units, available_stock, actions.*
FROM (
    SELECT sku_id, 6 * arg_max(weekly_units, date)::DOUBLE AS horizon_demand
    FROM weekly_demand
    GROUP BY sku_id
)
LEFT JOIN latest_stock USING (sku_id)
JOIN actions ON stockout_risk = if(horizon_demand > available_stock, 1, 0)
            AND overstock_risk = if(on_hand_units > 2 * greatest(horizon_demand, 1), 1, 0)
