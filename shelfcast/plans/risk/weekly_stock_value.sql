-- uses: clean_stock, clean_products
WITH counted AS (
    SELECT sku_id, date + (7 - isodow(date))::INT AS sunday FROM clean_stock
), weeks AS (
    SELECT sku_id,
           unnest(generate_series(
               min(sunday), (SELECT max(sunday) FROM counted), INTERVAL 7 DAY
           ))::DATE AS date
    FROM counted
    GROUP BY sku_id
)
SELECT category, w.date,
       count(*) AS n_skus,
       coalesce(sum(k.on_hand_units), 0)::BIGINT AS on_hand_units,
       coalesce(sum(k.on_hand_units * unit_cost), 0) AS stock_value,
       count(*) FILTER (k.on_hand_units IS NULL OR unit_cost IS NULL) AS n_unvalued
FROM weeks w
ASOF JOIN clean_stock k ON k.sku_id = w.sku_id AND w.date >= k.date
LEFT JOIN clean_products p ON p.sku_id = w.sku_id
GROUP BY category, w.date
