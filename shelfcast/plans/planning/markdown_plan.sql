-- uses: risk_scoring, clean_sales, clean_products
WITH weeks AS (
    SELECT sku_id, ln(sum(revenue) / sum(units_sold)) AS price, ln(sum(units_sold)) AS units
    FROM clean_sales
    WHERE units_sold > 0 AND revenue > 0
    GROUP BY sku_id, date_trunc('week', date)
), centred AS (
    SELECT sku_id, price - avg(price) OVER sku AS x, units - avg(units) OVER sku AS y
    FROM weeks
    WINDOW sku AS (PARTITION BY sku_id)
), slopes AS (
    SELECT category, count(*) AS n_weeks,
           if(sum(x * x) >= 0.000001, sum(x * y) / sum(x * x), NULL) AS elasticity
    FROM centred
    LEFT JOIN clean_products USING (sku_id)
    GROUP BY category
)
SELECT sku_id, horizon_demand, on_hand_units, p.category, unit_cost, list_price,
       coalesce(n_weeks, 0) AS n_weeks, elasticity,
       CASE WHEN elasticity < 0 AND horizon_demand > 0
            THEN list_price * pow(on_hand_units / (2 * horizon_demand), 1 / elasticity)
       END AS markdown_price,
       markdown_price < unit_cost AS below_cost
FROM risk_scoring
LEFT JOIN clean_products p USING (sku_id)
LEFT JOIN slopes s ON s.category IS NOT DISTINCT FROM p.category
WHERE recommended_action = 'Markdown / clear'
