SELECT p.* REPLACE (
    nullif(returned_to_shop_id, '') AS returned_to_shop_id, nullif(prod_size, '') AS prod_size,
    nullif(prod_brand, '') AS prod_brand, nullif(prod_title, '') AS prod_title,
    nullif(prod_type_1, '') AS prod_type_1, nullif(prod_season, '') AS prod_season,
    nullif(prod_color, '') AS prod_color, nullif(prod_heel, '') AS prod_heel,
    nullif(prod_type_3, '') AS prod_type_3, nullif(prod_type_4, '') AS prod_type_4,
    nullif(prod_type_5, '') AS prod_type_5, nullif(prod_material, '') AS prod_material,
    nullif(prod_print, '') AS prod_print, nullif(prod_comfort_sole, '') AS prod_comfort_sole,
    nullif(prod_comfort_wear, '') AS prod_comfort_wear, nullif(prod_clasp, '') AS prod_clasp
), t.revenue_2018_2019
FROM purchase_lines p LEFT JOIN customer_targets t ON t.cust_id = p.cust_id
