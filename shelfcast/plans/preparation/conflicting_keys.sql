SELECT 'sales_daily' AS table_name, date, sku_id,
       count(*) AS n_rows,
       count(DISTINCT (units_sold, revenue, unit_price, promo_flag)) AS n_versions,
       min(ingest_seq) AS kept_seq
FROM sales_daily
WHERE date IS NOT NULL AND sku_id IS NOT NULL
GROUP BY date, sku_id
HAVING n_versions > 1
UNION ALL
SELECT 'inventory_snapshots', date, sku_id,
       count(*),
       count(DISTINCT (on_hand_units, on_order_units, lead_time_days, reorder_point)) AS n_versions,
       max(ingest_seq)
FROM inventory_snapshots
WHERE date IS NOT NULL AND sku_id IS NOT NULL
GROUP BY date, sku_id
HAVING n_versions > 1
