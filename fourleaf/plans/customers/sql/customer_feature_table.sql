-- uses: customer_activity_features, customer_spend_features, customer_recency_features, customer_momentum_features, customer_size_features, favorite_brand_encoding
SELECT e.cust_id, e.side, t.revenue_2018_2019, a.* EXCLUDE (cust_id), s.* EXCLUDE (cust_id),
    r.* EXCLUDE (cust_id, first_order_date, last_order_date), m.* EXCLUDE (cust_id),
    b.* EXCLUDE (cust_id, favorite_brand), z.* EXCLUDE (cust_id), e.favorite_brand_encoded, e.favorite_brand_freq
FROM favorite_brand_encoding e
JOIN customer_activity_features a ON a.cust_id = e.cust_id
JOIN customer_spend_features s ON s.cust_id = e.cust_id
JOIN customer_recency_features r ON r.cust_id = e.cust_id
JOIN customer_momentum_features m ON m.cust_id = e.cust_id
JOIN customer_brand_features b ON b.cust_id = e.cust_id
JOIN customer_size_features z ON z.cust_id = e.cust_id
LEFT JOIN customer_targets t ON t.cust_id = e.cust_id
