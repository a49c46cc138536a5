-- uses: clean_sales, clean_stock
SELECT s.date, s.sku_id, s.units_sold,
       k.date AS snapshot_date, (s.date - k.date)::INT AS age_days,
       k.on_hand_units, k.on_order_units
FROM clean_sales s
ASOF LEFT JOIN clean_stock k ON k.sku_id = s.sku_id AND s.date >= k.date
