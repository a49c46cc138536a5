-- uses: stockout_episodes, clean_sales, clean_products
WITH days AS (
    SELECT sku_id, first_date, restocked_on, days_out,
           first_date + unnest(range(-28, days_out))::INT AS date
    FROM stockout_episodes
    WHERE restocked_on IS NOT NULL
), starts AS (
    SELECT sku_id, list_price, least(sold, greatest(counted, launch_date)) AS on_sale_from
    FROM (SELECT sku_id, min(date) AS counted FROM clean_stock GROUP BY sku_id)
    LEFT JOIN (SELECT sku_id, min(date) AS sold FROM clean_sales GROUP BY sku_id) USING (sku_id)
    LEFT JOIN clean_products USING (sku_id)
), judged AS (
    SELECT d.*, list_price, coalesce(units_sold, 0) AS units,
           date < first_date AND date >= on_sale_from AND NOT EXISTS (
               SELECT 1 FROM stockout_episodes e
               WHERE e.sku_id = d.sku_id AND d.date >= e.first_date AND d.date < e.restocked_on
           ) AS is_usual
    FROM days d
    JOIN starts USING (sku_id)
    LEFT JOIN clean_sales USING (sku_id, date)
)
SELECT sku_id, first_date, restocked_on, days_out,
       count(*) FILTER (is_usual) AS rate_days,
       avg(units) FILTER (is_usual) * days_out AS usual_units,
       (sum(units) FILTER (date >= first_date))::BIGINT AS sold_units,
       if(usual_units < sold_units, 0, usual_units - sold_units) AS lost_units,
       lost_units * list_price AS lost_revenue
FROM judged
GROUP BY sku_id, first_date, restocked_on, days_out, list_price
