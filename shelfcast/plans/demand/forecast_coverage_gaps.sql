-- uses: weekly_demand, clean_products
SELECT sku_id,
       count(p.sku_id) > 0 AS in_master,
       count(w.date)::INT AS n_weeks,
       max(w.date) AS last_week,
       CASE WHEN n_weeks = 0 THEN 'no_sales'
            WHEN n_weeks < 5 THEN 'short_history'
            WHEN last_week < max(max(w.date)) OVER () THEN 'stale'
       END AS reason
FROM clean_products p
FULL JOIN weekly_demand w USING (sku_id)
GROUP BY 1
QUALIFY reason IS NOT NULL
