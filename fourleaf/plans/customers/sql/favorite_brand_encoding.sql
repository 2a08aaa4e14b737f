-- uses: customer_brand_features
WITH favorites AS (
    SELECT cust_id, if(revenue_2018_2019 IS NULL, 'score', 'train') AS side, favorite_brand
    FROM customer_brand_features LEFT JOIN customer_targets USING (cust_id)
), fitted AS (
    SELECT favorite_brand, row_number() OVER (ORDER BY favorite_brand) - 1 AS code,
        count(*) / sum(count(*)) OVER () AS share
    FROM favorites WHERE side = 'train' GROUP BY favorite_brand
)
SELECT cust_id, side, favorite_brand, coalesce(code, -1)::INT AS favorite_brand_encoded,
    coalesce(share, 0) AS favorite_brand_freq
FROM favorites LEFT JOIN fitted USING (favorite_brand)
