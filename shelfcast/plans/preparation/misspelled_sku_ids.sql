-- uses: clean_products
SELECT s.sku_id, min(p.sku_id) AS likely_sku_id, n_rows, units_sold
FROM (
    SELECT sku_id, count(*) AS n_rows, sum(units_sold) AS units_sold
    FROM sales_daily
    ANTI JOIN clean_products USING (sku_id)
    GROUP BY sku_id
) s
JOIN clean_products p
    ON upper(regexp_extract(p.sku_id, '[A-Za-z0-9-]+'))
        = nullif(upper(regexp_extract(s.sku_id, '[A-Za-z0-9-]+')), '')
GROUP BY ALL
