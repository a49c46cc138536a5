-- uses: planning_view, weekly_demand
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS option_rank
FROM (
    SELECT 'category' AS filter_name, category AS option_value FROM planning_view
    UNION SELECT 'action', recommended_action FROM planning_view
    UNION SELECT 'sku', sku_id FROM weekly_demand
)
WHERE option_value IS NOT NULL
