-- uses: rebuilt_sales
SELECT date,
       sku_id,
       floor(greatest(units_sold, 0))::BIGINT AS units_sold,
       greatest(rebuilt_revenue, 0) AS revenue,
       filled_price AS unit_price,
       coalesce(promo_flag, 0) AS promo_flag
FROM rebuilt_sales
WHERE units_sold IS NOT NULL AND rebuilt_revenue IS NOT NULL AND filled_price IS NOT NULL
