-- uses: weekly_demand
WITH skus AS (
    SELECT sku_id,
           sum(weekly_units)::BIGINT AS total_units,
           count(*) FILTER (weekly_units = 0) / count(*) AS zero_week_share,
           stddev_samp(weekly_units) / nullif(avg(weekly_units), 0) AS variation
    FROM weekly_demand
    GROUP BY sku_id
), ranked AS (
    SELECT *,
           sum(total_units) OVER (ORDER BY total_units DESC, sku_id) - total_units AS ahead,
           sum(total_units) OVER () AS everything
    FROM skus
)
SELECT sku_id, total_units, ahead::BIGINT AS units_before,
       CASE WHEN 100 * ahead < 80 * everything THEN 'A'
            WHEN 100 * ahead < 95 * everything THEN 'B'
            ELSE 'C'
       END AS abc_class,
       zero_week_share, variation
FROM ranked
