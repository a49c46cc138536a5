-- uses: stream_weekly_demand, clean_stock
SELECT w.sku_id, w.date, weekly_units, k.date AS snapshot_date, on_hand_units,
       on_hand_units / nullif(weekly_units, 0) AS weeks_of_cover
FROM stream_weekly_demand w
JOIN clean_stock k ON k.sku_id = w.sku_id AND k.date BETWEEN w.date - 6 AND w.date
QUALIFY k.date = max(k.date) OVER (PARTITION BY w.sku_id, w.date)
