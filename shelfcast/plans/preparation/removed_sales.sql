-- Every raw sales row, with the rule that removes it before the repairs, if any.
SELECT ingest_seq,
       CASE WHEN date IS NULL OR sku_id IS NULL THEN 'null_key'
            WHEN ingest_seq > min(ingest_seq) OVER same_content THEN 'exact_duplicate'
            WHEN ingest_seq > min(ingest_seq) OVER same_day THEN 'duplicate_key'
       END AS rule
FROM sales_daily
WINDOW same_content AS (PARTITION BY date, sku_id, units_sold, revenue, unit_price, promo_flag),
       same_day AS (PARTITION BY date, sku_id)
