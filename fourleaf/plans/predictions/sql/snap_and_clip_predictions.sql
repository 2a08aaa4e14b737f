-- uses: usable_scores
WITH known AS (SELECT revenue_2018_2019 AS amount FROM customer_targets WHERE revenue_2018_2019 IS NOT NULL)
SELECT model, split, cust_id,
    (SELECT first(amount ORDER BY abs(amount - p), amount) FROM (SELECT DISTINCT amount FROM known)) AS snapped,
    (SELECT if(p < cap, p, cap) FROM (SELECT quantile_cont(amount, 0.99) AS cap FROM known)) AS clipped
FROM usable_scores
