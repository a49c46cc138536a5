-- The recommended action for each pair of flags.
SELECT *
FROM (VALUES
    (0, 0, 'Healthy'),
    (1, 0, 'Reorder now'),
    (0, 1, 'Markdown / clear'),
    (1, 1, 'Watch / volatile')
) AS pairs (stockout_risk, overstock_risk, recommended_action)
