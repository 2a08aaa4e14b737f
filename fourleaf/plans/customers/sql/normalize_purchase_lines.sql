WITH tidy AS (
    SELECT *,
        trim(regexp_replace(prod_size, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS size_text,
        list_transform(
            [prod_brand, prod_type_1, prod_season, prod_color, prod_heel, prod_type_3, prod_type_4, prod_type_5,
             prod_material, prod_print, prod_comfort_sole, prod_comfort_wear, prod_clasp],
            lambda cell: trim(regexp_replace(
                replace(trim(regexp_replace(lower(cell), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), ' and ', ','),
                ' *, *', ',', 'g'), ',')
        ) AS cells
    FROM purchase_lines
), split AS (
    SELECT *, list_transform(cells, lambda cell:
        list_sort(list_distinct(list_filter(string_split(coalesce(cell, ''), ','), lambda token: token <> '')))) AS tokens
    FROM tidy
)
SELECT * EXCLUDE (size_text, cells, tokens) REPLACE (
    CASE WHEN regexp_full_match(size_text, '[-+.0-9eE]+') AND isfinite(try_cast(size_text AS DOUBLE))
         THEN try_cast(size_text AS DOUBLE) END AS prod_size,
    coalesce(prod_web_only, false) AS prod_web_only, coalesce(prod_insole, false) AS prod_insole,
    coalesce(prod_outlet, false) AS prod_outlet,
    cells[1] AS prod_brand, cells[2] AS prod_type_1, cells[3] AS prod_season, cells[4] AS prod_color,
    cells[5] AS prod_heel, tokens[6] AS prod_type_3, tokens[7] AS prod_type_4, tokens[8] AS prod_type_5,
    tokens[9] AS prod_material, tokens[10] AS prod_print, tokens[11] AS prod_comfort_sole,
    tokens[12] AS prod_comfort_wear, tokens[13] AS prod_clasp
)
FROM split
