-- uses: oof_pairs
WITH populations AS (
    SELECT *, 'own' AS population FROM oof_pairs
    UNION ALL
    SELECT *, 'common' FROM oof_pairs
    QUALIFY count(*) OVER (PARTITION BY cust_id) = (SELECT count(DISTINCT model) FROM oof_pairs)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model, population ORDER BY p, cust_id) AS r,
        count(*) OVER (PARTITION BY model, population) AS n
    FROM populations
)
SELECT model, population, greatest(1, ceil(10 * (r - 1) / nullif(n - 1, 0)))::INT AS decile, count(*) AS n_customers,
    avg(y) AS avg_actual, avg(p) AS avg_predicted, avg(ln(1 + greatest(y, 0))) AS avg_log_actual,
    avg(ln(1 + p)) AS avg_log_predicted
FROM numbered
GROUP BY ALL
