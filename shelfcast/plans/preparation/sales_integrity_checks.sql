-- uses: clean_sales, clean_products, clean_stock
WITH sales AS (
    SELECT sku_id, date,
           date < (SELECT min(date) FROM retail_calendar)
               OR date > (SELECT max(date) FROM retail_calendar) AS is_outside
    FROM clean_sales
), problems AS (
    SELECT sku_id, date, 'unknown_sku' AS problem
    FROM sales ANTI JOIN clean_products USING (sku_id)
    UNION ALL SELECT sku_id, date, 'before_launch'
    FROM sales JOIN clean_products USING (sku_id) WHERE date < launch_date
    UNION ALL SELECT sku_id, date, 'outside_calendar'
    FROM sales WHERE is_outside
    UNION ALL SELECT sku_id, date, 'calendar_gap'
    FROM sales ANTI JOIN retail_calendar USING (date) WHERE is_outside IS NOT TRUE
    UNION ALL SELECT sku_id, date, 'no_stock_yet'
    FROM sales s
    WHERE NOT EXISTS (SELECT 1 FROM clean_stock k WHERE k.sku_id = s.sku_id AND k.date <= s.date)
)
SELECT sku_id, problem, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM problems
GROUP BY sku_id, problem
