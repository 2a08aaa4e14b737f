-- uses: usable_scores, customer_recency_features, customer_activity_features
WITH damped AS (
    SELECT *, CASE WHEN recency_days > 500 THEN 0 WHEN recency_days > 400 THEN p * 0.2 ELSE p END AS by_recency,
        CASE WHEN recency_days > 600 THEN p * 0.5 * 0.2 WHEN recency_days > 450 THEN p * 0.5 ELSE p END
            * if(return_rate > 0.85, 0.5, 1) AS by_behaviour
    FROM usable_scores LEFT JOIN customer_recency_features USING (cust_id) LEFT JOIN customer_activity_features USING (cust_id)
)
SELECT model, split, cust_id, if(by_recency < 5, 0, by_recency) AS recency_rule,
    if(p < 5, 0, by_recency) AS floor_first_rule, if(by_behaviour < 5, 0, by_behaviour) AS behavioral_rule
FROM damped
