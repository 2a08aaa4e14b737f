WITH marked AS (
    SELECT m.*, count(m.cust_id) OVER (PARTITION BY model, split, m.cust_id) > 1 AS repeated,
        t.cust_id IS NOT NULL AND (split = 'oof') = (revenue_2018_2019 IS NOT NULL) AS expected
    FROM model_predictions m LEFT JOIN customer_targets t ON t.cust_id = m.cust_id
), files AS (
    SELECT model, split, count(*) AS n_rows, count(*) - count(cust_id) AS n_null_ids,
        count(*) - count(prediction) AS n_null_predictions, count(*) FILTER (prediction < 0) AS n_negative,
        count(DISTINCT cust_id) FILTER (repeated) AS n_repeated_ids, count(DISTINCT cust_id) FILTER (expected) AS n_aligned
    FROM marked GROUP BY model, split
)
SELECT *,
    (SELECT count(*) FROM customer_targets WHERE (split = 'oof') = (revenue_2018_2019 IS NOT NULL)) - n_aligned AS n_missing,
    CASE WHEN n_null_ids = n_rows THEN 'no_ids' WHEN n_repeated_ids > 0 THEN 'repeated_ids'
         WHEN n_aligned = 0 THEN 'no_overlap' ELSE 'ok' END AS status
FROM files
