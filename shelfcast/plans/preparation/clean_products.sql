-- uses: first_products
WITH stripped AS (
    SELECT *, regexp_replace(category, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS label
    FROM first_products
)
SELECT sku_id,
       CASE WHEN label = '' THEN '' ELSE array_to_string(
           [CASE WHEN i > 1 AND regexp_matches(label[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]')
                 THEN lower(label[i]) ELSE upper(label[i]) END
            FOR i IN range(1, length(label) + 1)], '')
       END AS category,
       subcategory,
       launch_date,
       coalesce(unit_cost, list_price * 0.62::DOUBLE) AS unit_cost,
       list_price
FROM stripped
