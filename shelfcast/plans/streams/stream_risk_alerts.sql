-- uses: actions
WITH taken AS (
    SELECT *
    FROM inventory_snapshots k
    JOIN (SELECT sku_id, sum(planned_units) AS demand FROM demand_plan GROUP BY sku_id)
        USING (sku_id)
    WHERE date IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM inventory_snapshots earlier
        WHERE earlier.sku_id = k.sku_id
          AND earlier.ingest_seq < k.ingest_seq
          AND earlier.date > k.date
    )
)
SELECT ingest_seq, sku_id, date, on_hand_units, on_order_units,
       lag(recommended_action, 1, 'Healthy') OVER (PARTITION BY sku_id ORDER BY ingest_seq)
           AS from_action,
       recommended_action AS to_action
FROM taken
JOIN actions ON stockout_risk = if(demand > on_hand_units + on_order_units, 1, 0)
            AND overstock_risk = if(on_hand_units > 2 * greatest(demand, 1), 1, 0)
QUALIFY from_action <> to_action
