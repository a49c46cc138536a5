SELECT sku_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM sales_daily
WHERE sku_id IS NOT NULL
GROUP BY sku_id
QUALIFY 100 * approx_rows > total_rows
