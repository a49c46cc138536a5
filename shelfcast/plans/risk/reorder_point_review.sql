-- 95% of a normal distribution lies below 1.6448536269514722 standard deviations.
-- uses: weekly_demand, latest_stock
WITH recent AS (
    SELECT (SELECT max(date) FROM weekly_demand) - 7 * back::INT AS date FROM range(13) t(back)
), selling AS (
    SELECT sku_id, min(date) AS first_week
    FROM weekly_demand
    GROUP BY sku_id
    HAVING max(date) >= (SELECT min(date) FROM recent)
), demand AS (
    SELECT sku_id,
           avg(coalesce(weekly_units, 0)) AS weekly_mean,
           coalesce(stddev_samp(coalesce(weekly_units, 0)), 0) AS weekly_std
    FROM selling
    JOIN recent ON date >= first_week
    LEFT JOIN weekly_demand USING (sku_id, date)
    GROUP BY sku_id
)
SELECT sku_id, weekly_mean, weekly_std, lead_time_days, reorder_point,
       1.6448536269514722 * weekly_std * sqrt(if(lead_time_days >= 0, lead_time_days / 7, NULL))
           AS safety_stock,
       weekly_mean * (lead_time_days / 7) + safety_stock AS needed_point,
       if(needed_point < reorder_point, 0, needed_point - reorder_point) AS units_short,
       CASE WHEN date IS NULL THEN 'no_count'
            WHEN safety_stock IS NULL THEN 'no_lead_time'
            WHEN reorder_point IS NULL THEN 'no_reorder_point'
            WHEN units_short > 0 THEN 'too_low'
            ELSE 'sufficient' END AS finding
FROM demand
LEFT JOIN latest_stock USING (sku_id)
