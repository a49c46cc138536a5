SELECT * EXCLUDE (ingest_seq, loaded_on), min(ingest_seq) AS ingest_seq, count(*) AS copies
FROM sales_daily
GROUP BY ALL
