-- uses: screened_lines
SELECT line_id,
       cells['date']::DATE AS date,
       cells['sku_id'] AS sku_id,
       cells['units_sold']::DOUBLE AS units_sold,
       cells['revenue']::DOUBLE AS revenue,
       cells['unit_price']::DOUBLE AS unit_price,
       cells['promo_flag']::INT AS promo_flag
FROM screened_lines
WHERE feed = 'sales' AND outcome = 'accepted'
