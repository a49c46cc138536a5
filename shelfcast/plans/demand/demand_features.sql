-- uses: weekly_demand
SELECT *,
       (lag(weekly_units, 1) OVER weeks)::DOUBLE AS naive_pred,
       (lag(weekly_units, 1) OVER weeks)::DOUBLE AS lag_1,
       (lag(weekly_units, 2) OVER weeks)::DOUBLE AS lag_2,
       (lag(weekly_units, 4) OVER weeks)::DOUBLE AS lag_4,
       CASE WHEN count(*) OVER four = 4 THEN avg(weekly_units) OVER four END AS roll_mean_4,
       CASE WHEN count(*) OVER four = 4 THEN stddev_samp(weekly_units) OVER four END AS roll_std_4,
       weekofyear(date)::INT AS week_of_year,
       month(date)::INT AS month
FROM weekly_demand
WINDOW weeks AS (PARTITION BY sku_id ORDER BY date),
       four AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
