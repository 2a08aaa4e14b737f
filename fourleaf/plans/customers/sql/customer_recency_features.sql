-- uses: aged_lines
SELECT cust_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    last_order_date - first_order_date AS customer_lifetime_days, min(age) AS recency_days,
    count(DISTINCT order_date) / (customer_lifetime_days + 1) AS orders_per_day_raw,
    count(DISTINCT order_date) / (customer_lifetime_days + 30) AS orders_per_day,
    recency_days / (customer_lifetime_days + 1) AS recency_tenure_ratio,
    coalesce(avg(gap), 0) AS avg_days_between_orders, (recency_days <= 90)::INT AS recent_active_flag
FROM aged_lines
GROUP BY cust_id
