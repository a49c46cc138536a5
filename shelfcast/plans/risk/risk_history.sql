-- uses: actions
WITH demand AS (
    SELECT issued_on, sku_id, sum(planned_units) AS horizon_demand
    FROM (SELECT DISTINCT * FROM plan_archive)
    GROUP BY issued_on, sku_id
), matched AS (
    SELECT d.*, on_hand_units, on_order_units, on_hand_units + on_order_units AS available_stock,
           k.date AS snapshot_date
    FROM demand d
    LEFT JOIN inventory_snapshots k
        ON k.sku_id = d.sku_id AND k.date <= issued_on AND k.loaded_on <= issued_on
    QUALIFY row_number()
        OVER (PARTITION BY issued_on, d.sku_id ORDER BY k.date DESC, ingest_seq DESC) = 1
)
SELECT matched.* EXCLUDE (snapshot_date), actions.*, snapshot_date
FROM matched
JOIN actions ON stockout_risk = if(horizon_demand > available_stock, 1, 0)
            AND overstock_risk = if(on_hand_units > 2 * greatest(horizon_demand, 1), 1, 0)
