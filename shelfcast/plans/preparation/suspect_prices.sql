-- uses: clean_sales
SELECT date, sku_id, revenue, unit_price, median_price,
       unit_price / nullif(median_price, 0) AS price_ratio
FROM clean_sales
JOIN (SELECT sku_id, median(unit_price) AS median_price FROM clean_sales GROUP BY sku_id)
    USING (sku_id)
WHERE price_ratio >= 10 OR price_ratio * 10 <= 1
