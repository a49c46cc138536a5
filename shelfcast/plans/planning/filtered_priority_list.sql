-- uses: priority_list
SELECT * REPLACE (row_number() OVER (ORDER BY priority) AS priority)
FROM priority_list
WHERE category = 'Camping'
  AND recommended_action IN ('Reorder now', 'Markdown / clear')
  AND regexp_matches(sku_id, 'p-[0-9]*[0-8]$', 'i')
