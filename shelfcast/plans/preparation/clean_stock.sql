SELECT date,
       sku_id,
       CASE WHEN on_hand_units < 0 THEN 0 ELSE on_hand_units END AS on_hand_units,
       CASE WHEN on_order_units < 0 THEN 0 ELSE on_order_units END AS on_order_units,
       lead_time_days,
       reorder_point
FROM inventory_snapshots
WHERE date IS NOT NULL AND sku_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, sku_id ORDER BY ingest_seq DESC) = 1
