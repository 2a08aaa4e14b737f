-- uses: normalize_purchase_lines
WITH single AS (
    UNPIVOT normalize_purchase_lines ON prod_brand, prod_type_1, prod_season, prod_color, prod_heel
    INTO NAME column_name VALUE value
), multiple AS (
    UNPIVOT normalize_purchase_lines ON prod_type_3, prod_type_4, prod_type_5, prod_material, prod_print,
        prod_comfort_sole, prod_comfort_wear, prod_clasp
    INTO NAME column_name VALUE tokens
)
SELECT column_name, value, count(*) AS n_rows
FROM (SELECT column_name, value FROM single UNION ALL SELECT column_name, unnest(tokens) FROM multiple)
GROUP BY ALL
