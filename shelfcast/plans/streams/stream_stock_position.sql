SELECT sku_id, date, ingest_seq,
       if(on_hand_units < 0, 0, on_hand_units) AS on_hand_units,
       if(on_order_units < 0, 0, on_order_units) AS on_order_units,
       lead_time_days, reorder_point,
       count(*) OVER (PARTITION BY sku_id) AS n_rows_seen
FROM inventory_snapshots
WHERE date IS NOT NULL AND sku_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY date DESC, ingest_seq DESC) = 1
