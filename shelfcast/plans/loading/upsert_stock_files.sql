-- uses: clean_stock, load_stock_csv
WITH delivered AS (
    SELECT date, sku_id,
           if(on_hand_units < 0, 0, on_hand_units) AS on_hand_units,
           if(on_order_units < 0, 0, on_order_units) AS on_order_units,
           lead_time_days, reorder_point
    FROM load_stock_csv
    QUALIFY row_number() OVER (PARTITION BY date, sku_id ORDER BY line_id DESC) = 1
), different AS (
    SELECT * FROM delivered EXCEPT SELECT * FROM clean_stock
)
SELECT *, 'unchanged' AS change_kind FROM clean_stock ANTI JOIN different USING (date, sku_id)
UNION ALL SELECT *, 'updated' FROM different SEMI JOIN clean_stock USING (date, sku_id)
UNION ALL SELECT *, 'inserted' FROM different ANTI JOIN clean_stock USING (date, sku_id)
