-- uses: normalize_purchase_lines, category_value_counts
WITH with_frequent AS (
    SELECT *, (
        SELECT list(column_name || '=' || value) FROM category_value_counts
        WHERE n_rows >= if(column_name = 'prod_brand', 1000, 300)
    ) AS names
    FROM normalize_purchase_lines WHERE prod_size IS NOT NULL
), kept AS (
    SELECT DISTINCT * EXCLUDE (names) REPLACE (
        coalesce(returned_to_shop_id, 'none') AS returned_to_shop_id,
        coalesce(prod_heel, 'no heel') AS prod_heel,
        if(list_contains(names, 'prod_brand=' || prod_brand), prod_brand, 'other_brand') AS prod_brand,
        list_sort(list_distinct([if(list_contains(names, 'prod_type_3=' || t), t, 'other') FOR t IN prod_type_3]))
            AS prod_type_3,
        list_sort(list_distinct([if(list_contains(names, 'prod_type_4=' || t), t, 'other') FOR t IN prod_type_4]))
            AS prod_type_4,
        list_sort(list_distinct([if(list_contains(names, 'prod_type_5=' || t), t, 'other') FOR t IN prod_type_5]))
            AS prod_type_5,
        list_sort(list_distinct([if(list_contains(names, 'prod_material=' || t), t, 'other') FOR t IN prod_material]))
            AS prod_material,
        list_sort(list_distinct([if(list_contains(names, 'prod_print=' || t), t, 'other') FOR t IN prod_print]))
            AS prod_print,
        list_sort(list_distinct([if(list_contains(names, 'prod_comfort_sole=' || t), t, 'other') FOR t IN prod_comfort_sole]))
            AS prod_comfort_sole,
        list_sort(list_distinct([if(list_contains(names, 'prod_comfort_wear=' || t), t, 'other') FOR t IN prod_comfort_wear]))
            AS prod_comfort_wear,
        list_sort(list_distinct([if(list_contains(names, 'prod_clasp=' || t), t, 'other') FOR t IN prod_clasp]))
            AS prod_clasp
    )
    FROM with_frequent
)
SELECT kept.*, t.revenue_2018_2019, if(t.revenue_2018_2019 IS NULL, 'score', 'train') AS side
FROM kept LEFT JOIN customer_targets t ON t.cust_id = kept.cust_id
