-- uses: aged_lines
SELECT cust_id, count(DISTINCT order_date) FILTER (age <= 90) AS orders_last_90d,
    coalesce(sum(sale_revenue) FILTER (age <= 90), 0) AS revenue_last_90d,
    ln(1 + greatest(revenue_last_90d, 0)) AS log_revenue_last_90d,
    coalesce(revenue_last_90d / nullif(sum(sale_revenue) + 1, 0), 0) AS recent_revenue_ratio,
    (orders_last_90d > 0)::INT AS has_recent_orders,
    coalesce(count(DISTINCT order_date) FILTER (age <= 180)
        / (nullif(count(DISTINCT order_date) FILTER (age > 180 AND age <= 360), 0) + 1), 0) AS frequency_deceleration,
    coalesce(stddev_samp(month(order_date)), 0) AS month_std, count(DISTINCT month(order_date)) AS unique_months
FROM aged_lines
GROUP BY cust_id
