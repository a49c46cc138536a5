-- uses: weekly_demand
SELECT (date - issued_on)::INT AS lead_days,
       count(*) AS n_planned,
       count(weekly_units) AS n_scored,
       sum(abs(weekly_units - planned_units)) / nullif(sum(weekly_units), 0) AS wape,
       avg(planned_units - weekly_units) AS bias
FROM (SELECT DISTINCT * FROM plan_archive)
LEFT JOIN weekly_demand USING (sku_id, date)
GROUP BY lead_days
