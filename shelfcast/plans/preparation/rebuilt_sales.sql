-- The first row of every SKU day, with its amounts after each rebuilding step.
-- uses: first_sales
WITH derived AS (
    SELECT *,
           coalesce(revenue, units_sold * unit_price) AS rebuilt_revenue,
           coalesce(unit_price, CASE WHEN units_sold > 0 THEN rebuilt_revenue / units_sold END)
               AS derived_price
    FROM first_sales
)
SELECT *, coalesce(derived_price, median_price) AS filled_price
FROM derived
JOIN (SELECT sku_id, median(derived_price) AS median_price FROM derived GROUP BY sku_id)
    USING (sku_id)
