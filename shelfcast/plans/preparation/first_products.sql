-- The first raw row of every product.
SELECT *
FROM sku_master
WHERE sku_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY ingest_seq) = 1
