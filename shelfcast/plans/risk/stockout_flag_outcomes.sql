-- uses: risk_history, clean_stock
SELECT issued_on, stockout_risk,
       count(DISTINCT h.sku_id) AS n_skus,
       count(DISTINCT h.sku_id) FILTER (k.on_hand_units IS NOT NULL) AS n_observed,
       count(DISTINCT h.sku_id) FILTER (k.on_hand_units = 0) AS n_ran_out,
       n_ran_out / nullif(n_observed, 0) AS ran_out_share
FROM risk_history h
LEFT JOIN clean_stock k ON k.sku_id = h.sku_id AND k.date > issued_on AND k.date <= issued_on + 42
GROUP BY issued_on, stockout_risk
