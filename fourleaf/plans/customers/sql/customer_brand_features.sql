-- uses: clean_purchase_lines
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY cust_id, prod_brand) AS brand_lines,
        lag(prod_brand) OVER (PARTITION BY cust_id ORDER BY order_date, order_id, prod_id, prod_brand) AS previous
    FROM clean_purchase_lines
)
SELECT cust_id, first(prod_brand ORDER BY brand_lines DESC, prod_brand) AS favorite_brand,
    max(brand_lines) AS favorite_brand_orders, favorite_brand_orders / count(DISTINCT prod_id) AS favorite_brand_share,
    coalesce(avg((prod_brand = previous)::INT), 0) AS brand_stickiness
FROM lines
GROUP BY cust_id
