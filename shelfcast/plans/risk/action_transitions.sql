-- uses: risk_history
SELECT now.issued_on,
       coalesce(earlier.recommended_action, 'New') AS from_action,
       now.recommended_action AS to_action,
       count(*) AS n_skus
FROM risk_history now
ASOF LEFT JOIN risk_history earlier
    ON earlier.sku_id = now.sku_id AND now.issued_on > earlier.issued_on
GROUP BY ALL
