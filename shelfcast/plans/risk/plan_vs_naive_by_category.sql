-- uses: weekly_demand, clean_products
SELECT category,
       count(*) AS n_scored,
       sum(abs(a.weekly_units - planned_units)) / nullif(sum(a.weekly_units), 0) AS plan_wape,
       sum(abs(a.weekly_units - n.weekly_units)) / nullif(sum(a.weekly_units), 0) AS naive_wape,
       coalesce(plan_wape < naive_wape, false) AS plan_beats_naive,
       (1 - plan_wape / nullif(naive_wape, 0)) * 100 AS improvement_pct
FROM (SELECT DISTINCT * FROM plan_archive) p
JOIN weekly_demand a ON a.sku_id = p.sku_id AND a.date = p.date
JOIN weekly_demand n ON n.sku_id = p.sku_id AND n.date = p.issued_on
LEFT JOIN clean_products c ON c.sku_id = p.sku_id
GROUP BY category
