-- uses: stream_weekly_demand
WITH plans AS (
    SELECT sku_id, date, planned_units AS planned
    FROM plan_archive
    WHERE issued_on < date
    QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY issued_on DESC) = 1
)
SELECT date,
       count(*) AS n_skus,
       sum(weekly_units)::BIGINT AS actual_units,
       sum(planned) AS planned_units,
       sum(abs(weekly_units - planned)) / nullif(actual_units, 0) AS wape,
       (planned_units - actual_units) / n_skus AS bias
FROM stream_weekly_demand
JOIN plans USING (sku_id, date)
GROUP BY date
