-- uses: customer_feature_table
WITH train AS (
    SELECT * EXCLUDE (side), revenue_2018_2019 AS y FROM customer_feature_table WHERE side = 'train'
)
SELECT * FROM (UNPIVOT train ON COLUMNS(* EXCLUDE (cust_id, y)) INTO NAME variable VALUE value)
