-- uses: clean_stock
WITH counts AS (
    SELECT *,
           count(*) FILTER (on_hand_units > 0) OVER by_date AS run,
           lead(date) OVER by_date AS next_date
    FROM clean_stock
    WHERE on_hand_units IS NOT NULL
    WINDOW by_date AS (PARTITION BY sku_id ORDER BY date)
)
SELECT sku_id,
       min(date) AS first_date,
       max(date) AS last_date,
       count(*) AS n_counts,
       last(next_date ORDER BY date) AS restocked_on,
       (restocked_on - first_date)::INT AS days_out
FROM counts
WHERE on_hand_units = 0
GROUP BY sku_id, run
