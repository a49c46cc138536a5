-- uses: screened_lines
SELECT line_id,
       cells['date']::DATE AS date,
       cells['sku_id'] AS sku_id,
       cells['on_hand_units']::BIGINT AS on_hand_units,
       cells['on_order_units']::BIGINT AS on_order_units,
       cells['lead_time_days']::INT AS lead_time_days,
       cells['reorder_point']::BIGINT AS reorder_point
FROM screened_lines
WHERE feed = 'stock' AND outcome = 'accepted'
