-- uses: screened_lines
SELECT line_id,
       cells['sku_id'] AS sku_id,
       cells['category'] AS category,
       cells['subcategory'] AS subcategory,
       cells['launch_date']::DATE AS launch_date,
       cells['unit_cost']::DOUBLE AS unit_cost,
       cells['list_price']::DOUBLE AS list_price
FROM screened_lines
WHERE feed = 'products' AND outcome = 'accepted'
