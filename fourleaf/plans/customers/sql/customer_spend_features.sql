-- uses: clean_purchase_lines
SELECT cust_id, coalesce(sum(revenue), 0) AS total_spent, coalesce(avg(revenue), 0) AS avg_order_value,
    coalesce(max(revenue), 0) AS max_order_value, coalesce(stddev_samp(revenue), 0) AS revenue_std,
    coalesce(median(revenue), 0) AS revenue_median, coalesce(sum(discount), 0) AS total_discount,
    coalesce(avg(discount), 0) AS avg_discount, coalesce(min(discount), 0) AS max_discount,
    coalesce(stddev_samp(discount), 0) AS discount_std,
    coalesce(total_discount / nullif(total_spent + 1e-9, 0), 0) AS discount_ratio,
    total_spent / (count(DISTINCT prod_id) + 1e-9) AS avg_unit_price,
    count(*) FILTER (discount = 0) / count(*) AS full_price_affinity,
    coalesce(first(revenue ORDER BY order_date, order_id, prod_id, revenue) FILTER (revenue IS NOT NULL), 0)
        AS first_order_value,
    coalesce(last(revenue ORDER BY order_date, order_id, prod_id, revenue) FILTER (revenue IS NOT NULL), 0)
        AS last_order_value,
    last_order_value - first_order_value AS spending_trend,
    ln(1 + greatest(total_spent, 0)) AS log_total_spent, ln(1 + greatest(avg_order_value, 0)) AS log_avg_order_value
FROM (SELECT *, sale_revenue AS revenue, sale_discount_applied AS discount FROM clean_purchase_lines)
GROUP BY cust_id
