-- uses: clean_purchase_lines
SELECT cust_id, count(DISTINCT prod_size) AS unique_sizes, max(prod_size) - min(prod_size) AS size_growth,
    (last(prod_size ORDER BY order_date, order_id, prod_id, prod_size)
        - first(prod_size ORDER BY order_date, order_id, prod_id, prod_size))
        / (max(order_date) - min(order_date) + 1) AS size_velocity,
    unique_sizes / (count(DISTINCT prod_id) + 1) AS size_stability_ratio
FROM clean_purchase_lines
GROUP BY cust_id
