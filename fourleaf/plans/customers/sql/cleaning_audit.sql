-- uses: clean_purchase_lines
WITH counts AS (
    SELECT (SELECT count(*) FROM purchase_lines) AS input_rows,
        (SELECT count(prod_size) FROM normalize_purchase_lines) AS sized, count(*) AS kept,
        count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'score') AS score_rows,
        count(DISTINCT cust_id) FILTER (side = 'train') AS train_customers,
        count(DISTINCT cust_id) FILTER (side = 'score') AS score_customers
    FROM clean_purchase_lines
)
SELECT input_rows, input_rows - sized AS bad_size_rows, sized - kept AS duplicate_rows,
    if(sized = 0, 0, (sized - kept) / nullif(sized, 0)) AS duplicate_share,
    train_rows, score_rows, train_customers, score_customers
FROM counts
