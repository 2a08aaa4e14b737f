-- uses: clean_purchase_lines
SELECT cust_id, count(DISTINCT order_date) AS n_orders, count(DISTINCT prod_id) AS n_products,
    count(DISTINCT prod_brand) AS n_brands, count(DISTINCT prod_type_1) AS n_categories,
    count(DISTINCT prod_color) AS n_colors, count(*) FILTER (returned_to_shop_id <> 'none') AS n_returns,
    (n_returns > 0)::INT AS returned_flag, (n_returns > 0)::INT AS has_returns,
    n_returns / count(*) AS return_rate, avg(prod_outlet::INT) AS outlet_rate,
    coalesce(avg(pack_date - order_date), 0) AS avg_days_to_pack,
    n_products / n_orders AS product_diversity_ratio, n_brands / n_orders AS brand_diversity_ratio,
    n_returns / n_orders AS returns_per_order
FROM clean_purchase_lines
GROUP BY cust_id
