-- uses: risk_scoring
SELECT recommended_action,
       count(*) AS n_skus,
       (row_number() OVER (ORDER BY count(*) DESC, recommended_action))::INT AS count_rank
FROM risk_scoring
GROUP BY recommended_action
