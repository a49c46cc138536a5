-- uses: first_sales
SELECT sku_id,
       date + (7 - isodow(date))::INT AS date,
       sum(floor(greatest(units_sold, 0)))::BIGINT AS weekly_units,
       count(*)::INT AS n_days
FROM first_sales
WHERE units_sold IS NOT NULL
GROUP BY 1, 2
