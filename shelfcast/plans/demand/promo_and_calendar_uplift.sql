-- uses: clean_sales, clean_products
WITH days AS (
    SELECT *,
           avg(units_sold)
               FILTER (promo_flag <> 1 AND is_holiday IS DISTINCT FROM 1 AND promo_event IS NULL)
               OVER (PARTITION BY sku_id) AS usual
    FROM clean_sales
    LEFT JOIN clean_products USING (sku_id)
    LEFT JOIN retail_calendar USING (date)
), influenced AS (
    SELECT *, 'promo' AS driver, 'yes' AS driver_value FROM days WHERE promo_flag = 1
    UNION ALL SELECT *, 'holiday', 'yes' FROM days WHERE is_holiday = 1
    UNION ALL SELECT *, 'event', promo_event FROM days WHERE promo_event IS NOT NULL
    UNION ALL SELECT *, 'season', season FROM days WHERE season IS NOT NULL
)
SELECT category, driver, driver_value,
       count(*) AS n_rows,
       sum(units_sold)::BIGINT AS units,
       sum(usual) AS usual_units,
       units / nullif(usual_units, 0) AS lift
FROM influenced
WHERE usual IS NOT NULL
GROUP BY category, driver, driver_value
