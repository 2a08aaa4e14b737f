SELECT cust_id, coalesce(sum(sale_revenue), 0) AS total_rev, avg(sale_revenue) AS avg_rev,
    stddev_samp(sale_revenue) AS rev_volatility, avg(sale_discount_applied) AS avg_discount,
    avg((returned_to_shop_id IS NOT NULL)::INT) AS return_rate, count(DISTINCT prod_brand) AS brand_loyalty,
    count(*) AS total_items, max(order_date) - min(order_date) AS customer_tenure,
    count(DISTINCT order_date) AS order_count
FROM purchase_lines
GROUP BY cust_id
