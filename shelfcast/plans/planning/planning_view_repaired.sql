-- uses: planning_view, clean_stock, clean_products, actions
WITH counts AS (
    SELECT *, on_hand_units + on_order_units AS available_stock
    FROM clean_stock
    QUALIFY date = max(date) OVER (PARTITION BY sku_id)
)
SELECT v.sku_id, horizon_demand, k.on_hand_units, k.on_order_units, k.available_stock, a.*,
       p.category,
       CASE WHEN a.stockout_risk = 1
                THEN greatest(horizon_demand - k.available_stock, 0) * p.list_price
            WHEN a.overstock_risk = 1
                THEN greatest(k.on_hand_units - horizon_demand, 0) * p.unit_cost
            ELSE 0
       END AS rupee_value_at_stake,
       v.recommended_action AS raw_action,
       v.rupee_value_at_stake AS raw_value_at_stake,
       a.recommended_action <> v.recommended_action AS action_changed
FROM planning_view v
LEFT JOIN counts k ON k.sku_id = v.sku_id
LEFT JOIN clean_products p ON p.sku_id = v.sku_id
JOIN actions a ON a.stockout_risk = if(horizon_demand > k.available_stock, 1, 0)
              AND a.overstock_risk = if(k.on_hand_units > 2 * greatest(horizon_demand, 1), 1, 0)
