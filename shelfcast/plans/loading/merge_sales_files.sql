-- uses: first_sales, load_sales_csv
SELECT date, sku_id, units_sold, revenue, unit_price, promo_flag, origin
FROM (
    SELECT *, 'stored' AS origin FROM first_sales
    UNION ALL BY NAME
    SELECT *, 'file' AS origin FROM load_sales_csv
)
QUALIFY row_number() OVER (PARTITION BY date, sku_id ORDER BY line_id NULLS FIRST) = 1
