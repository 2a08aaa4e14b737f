WITH wide AS (
    SELECT {
        'n_rows': count(*), 'n_null': count(*) - count(COLUMNS(*)), 'n_distinct': count(DISTINCT COLUMNS(*)),
        'first_values': CASE WHEN typeof(min(COLUMNS(*))) = 'VARCHAR'
            THEN coalesce(list_sort(list_distinct(list(COLUMNS(*)::VARCHAR)))[:10], []) END
    } AS "\0"
    FROM purchase_lines
)
SELECT column_name, unnest(figures) FROM (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE figures)
