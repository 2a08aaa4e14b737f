-- uses: clean_purchase_lines
SELECT *, max(order_date) OVER (PARTITION BY side) - order_date AS age,
    order_date - lag(order_date) OVER (PARTITION BY cust_id ORDER BY order_date) AS gap
FROM clean_purchase_lines
