-- uses: clean_sales, clean_products
SELECT date_trunc('month', date)::DATE AS month_start,
       grain,
       CASE WHEN grain <> 'total' THEN category END AS category,
       CASE WHEN grain = 'subcategory' THEN subcategory END AS subcategory,
       count(DISTINCT sku_id) AS n_skus,
       sum(units_sold)::BIGINT AS units,
       sum(revenue) AS revenue,
       coalesce(sum(units_sold * unit_cost), 0) AS goods_cost
FROM (SELECT *, unnest(['total', 'category', 'subcategory']) AS grain FROM clean_sales)
LEFT JOIN clean_products USING (sku_id)
GROUP BY 1, 2, 3, 4
