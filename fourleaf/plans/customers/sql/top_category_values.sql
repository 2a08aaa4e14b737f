-- uses: category_value_counts
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value)::INT AS rank,
    value, n_rows, count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM category_value_counts
QUALIFY rank <= 20
