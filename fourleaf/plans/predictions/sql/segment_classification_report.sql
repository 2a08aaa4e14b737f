-- uses: segment_confusion_matrix
WITH margins AS (
    SELECT model, actual AS segment, n_customers AS hits,
        sum(n_customers) OVER (PARTITION BY model, actual) AS support,
        sum(n_customers) OVER (PARTITION BY model, predicted) AS claimed
    FROM segment_confusion_matrix
    QUALIFY actual = predicted AND support + claimed > 0
), classes AS (
    SELECT *, coalesce(hits / nullif(claimed, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM margins
)
SELECT model, segment, p AS "precision", r AS recall, f AS f1, support::BIGINT AS support FROM classes
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT FROM classes GROUP BY model
