-- The first raw row of every SKU day.
SELECT *
FROM sales_daily
WHERE date IS NOT NULL AND sku_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, sku_id ORDER BY ingest_seq) = 1
