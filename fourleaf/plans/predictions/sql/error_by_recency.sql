-- uses: oof_pairs, customer_recency_features
SELECT model, recency_bin, count(*) FILTER (recency_days BETWEEN low AND high) AS n_customers,
    avg(abs(y - p)) FILTER (recency_days BETWEEN low AND high) AS mae
FROM oof_pairs LEFT JOIN customer_recency_features USING (cust_id), (
    VALUES ('0-30', 0, 30), ('31-90', 31, 90), ('91-180', 91, 180), ('181-365', 181, 365), ('366-500', 366, 500),
        ('500+', 501, 10000)
) AS bins (recency_bin, low, high)
GROUP BY model, recency_bin
