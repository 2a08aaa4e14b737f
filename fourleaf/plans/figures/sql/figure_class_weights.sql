WITH largest AS (
    SELECT category, (7 * count(*) + 5) // 10 AS n_train
    FROM figure_records JOIN figure_images ON path = 'images/' || minifig_number || '.jpg'
    WHERE category IS NOT NULL
    GROUP BY category ORDER BY count(*) DESC, category LIMIT 40
)
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS class_index, n_train,
    sum(n_train) OVER () / (count(*) OVER () * n_train) AS balanced_weight, sqrt(balanced_weight) AS smoothed_weight
FROM largest
