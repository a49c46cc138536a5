-- uses: first_products, clean_products
SELECT r.category AS raw_category,
       c.category,
       count(*) AS n_skus,
       r.category IS DISTINCT FROM c.category AS is_changed
FROM first_products r
JOIN clean_products c USING (sku_id)
GROUP BY r.category, c.category
