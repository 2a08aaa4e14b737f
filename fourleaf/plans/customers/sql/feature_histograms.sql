-- uses: train_values
WITH shown AS (
    SELECT variable, value FROM train_values
    WHERE variable IN ('total_spent', 'n_orders', 'recency_days', 'orders_per_day', 'avg_order_value',
                       'revenue_last_90d', 'revenue_2018_2019')
    UNION ALL
    SELECT 'log_revenue', ln(1 + greatest(value, 0)) FROM train_values WHERE variable = 'revenue_2018_2019'
), doubled AS (
    SELECT *, true AS with_zeros FROM shown UNION ALL SELECT *, false FROM shown WHERE value <> 0
), bins AS (
    SELECT variable, with_zeros, unnest(range(50))::INT AS bin,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo, max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM doubled GROUP BY variable, with_zeros
)
SELECT variable, with_zeros, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    count(*) FILTER (least(49, floor(50 * (value - lo) / (hi - lo) + 1e-9)) = bin) AS n_customers
FROM bins JOIN doubled USING (variable, with_zeros)
GROUP BY variable, with_zeros, bin, lo, hi
