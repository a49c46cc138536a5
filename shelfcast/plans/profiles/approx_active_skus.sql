-- uses: clean_products
SELECT category, month_start, count(DISTINCT sku_id) AS active_skus
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM sales_daily)
LEFT JOIN clean_products USING (sku_id)
WHERE date IS NOT NULL AND sku_id IS NOT NULL AND units_sold > 0
GROUP BY GROUPING SETS ((category, month_start), (category))
