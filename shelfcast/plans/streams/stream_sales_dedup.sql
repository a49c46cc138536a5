-- uses: first_sales, clean_products
SELECT date, sku_id, units_sold, revenue, unit_price, promo_flag, ingest_seq,
       category, coalesce(is_holiday, 0) AS is_holiday, promo_event
FROM first_sales
LEFT JOIN clean_products USING (sku_id)
LEFT JOIN retail_calendar USING (date)
