-- uses: train_values
WITH boxes AS (
    SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM train_values WHERE variable IN ('total_spent', 'avg_order_value', 'revenue_last_90d', 'n_orders')
    GROUP BY variable
)
SELECT variable AS feature, count(*) AS n, q1, median, q3,
    min(value) FILTER (value >= low) AS whisker_low, max(value) FILTER (value <= high) AS whisker_high,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM boxes JOIN train_values USING (variable)
GROUP BY variable, q1, median, q3
