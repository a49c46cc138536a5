SELECT loaded_on,
       count(*) AS n_rows,
       count(*) FILTER (date IS NULL OR sku_id IS NULL) AS n_null_key,
       count(*) FILTER (units_sold IS NULL OR revenue IS NULL OR unit_price IS NULL) AS n_missing,
       count(*) FILTER (units_sold < 0 OR revenue < 0) AS n_negative,
       count(*) FILTER (loaded_on - date > 1) AS n_late,
       max(loaded_on - date)::INT AS max_delay_days
FROM sales_daily
GROUP BY loaded_on
