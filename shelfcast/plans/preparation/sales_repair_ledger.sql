-- uses: removed_sales, rebuilt_sales
WITH days AS (
    SELECT *,
           units_sold IS NOT NULL AND rebuilt_revenue IS NOT NULL AND filled_price IS NOT NULL
               AS survives
    FROM rebuilt_sales
)
SELECT ingest_seq, rule, NULL::DOUBLE AS old_value, NULL::DOUBLE AS new_value
FROM removed_sales WHERE rule IS NOT NULL
UNION ALL SELECT ingest_seq, 'revenue_rebuilt', NULL, rebuilt_revenue
FROM days WHERE revenue IS NULL AND rebuilt_revenue IS NOT NULL
UNION ALL SELECT ingest_seq, 'price_derived', NULL, derived_price
FROM days WHERE unit_price IS NULL AND derived_price IS NOT NULL
UNION ALL SELECT ingest_seq, 'price_median', NULL, filled_price
FROM days WHERE derived_price IS NULL AND filled_price IS NOT NULL
UNION ALL SELECT ingest_seq, 'units_floored', units_sold, 0
FROM days WHERE units_sold < 0
UNION ALL SELECT ingest_seq, 'revenue_floored', rebuilt_revenue, 0
FROM days WHERE rebuilt_revenue < 0
UNION ALL SELECT ingest_seq, 'unrecoverable', NULL, NULL
FROM days WHERE NOT survives
UNION ALL SELECT ingest_seq, 'units_truncated', units_sold, floor(units_sold)
FROM days WHERE survives AND units_sold > 0 AND units_sold <> floor(units_sold)
UNION ALL SELECT ingest_seq, 'promo_filled', NULL, 0
FROM days WHERE survives AND promo_flag IS NULL
