SELECT sku_id, date, on_hand_units, on_order_units, lead_time_days, reorder_point,
       on_hand_units + on_order_units AS available_stock,
       (max(date) OVER () - date)::INT AS age_days
FROM inventory_snapshots
WHERE date IS NOT NULL AND sku_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY date DESC, ingest_seq DESC) = 1
