-- uses: weekly_demand
SELECT sku_id, w.date AS last_week, weekly_units AS last_units,
       p.date AS next_week, planned_units AS next_units
FROM (SELECT * FROM weekly_demand QUALIFY date = max(date) OVER (PARTITION BY sku_id)) w
LEFT JOIN (SELECT * FROM demand_plan QUALIFY date = min(date) OVER (PARTITION BY sku_id)) p
    USING (sku_id)
