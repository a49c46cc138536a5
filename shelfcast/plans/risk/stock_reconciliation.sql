-- uses: clean_stock, clean_sales
WITH pairs AS (
    SELECT sku_id, date AS from_date, lead(date) OVER counts AS to_date, on_order_units,
           on_hand_units AS opening_units, lead(on_hand_units) OVER counts AS closing_units
    FROM clean_stock
    WHERE on_hand_units IS NOT NULL
    WINDOW counts AS (PARTITION BY sku_id ORDER BY date)
    QUALIFY to_date IS NOT NULL
)
SELECT p.sku_id, from_date, to_date, opening_units, closing_units,
       coalesce(sum(units_sold), 0)::BIGINT AS sold_units,
       closing_units - opening_units + sold_units AS gap_units,
       CASE WHEN gap_units = 0 THEN 'balanced'
            WHEN gap_units < 0 THEN 'loss'
            WHEN on_order_units > 0 THEN 'receipt'
            ELSE 'unexplained_gain' END AS finding
FROM pairs p
LEFT JOIN clean_sales s ON s.sku_id = p.sku_id AND date >= from_date AND date < to_date
GROUP BY p.sku_id, from_date, to_date, opening_units, closing_units, on_order_units
