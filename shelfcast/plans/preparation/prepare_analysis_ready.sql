-- uses: clean_sales, clean_products, clean_stock
SELECT s.*,
       p.category, p.subcategory, p.launch_date, p.unit_cost, p.list_price,
       c.week, c.month, c.season, coalesce(c.is_holiday, 0) AS is_holiday, c.promo_event,
       k.on_hand_units, k.on_order_units, k.lead_time_days, k.reorder_point
FROM clean_sales s
LEFT JOIN clean_products p ON p.sku_id = s.sku_id
LEFT JOIN retail_calendar c ON c.date = s.date
ASOF LEFT JOIN clean_stock k ON k.sku_id = s.sku_id AND s.date >= k.date
