-- uses: oof_pairs
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model ORDER BY y) + count(*) OVER (PARTITION BY model, y) / 2 AS y_rank,
        rank() OVER (PARTITION BY model ORDER BY p) + count(*) OVER (PARTITION BY model, p) / 2 AS p_rank
    FROM oof_pairs
)
SELECT model, regexp_replace(lower(model), '[ /]', '_', 'g') AS slug, count(*) AS n_rows,
    avg(abs(y - p)) AS mae, median(abs(y - p)) AS median_ae,
    if(min(y) < max(y) AND min(p) < max(p), corr(y_rank, p_rank), 0) AS spearman,
    avg((p = 0)::INT) AS zero_rate, coalesce(avg(p) FILTER (p > 0), 0) AS positive_mean,
    count(*) FILTER (y = 0 AND p = 0) AS both_zero, count(*) FILTER (y = 0 AND p > 0) AS only_actual_zero,
    count(*) FILTER (y <> 0 AND p = 0) AS only_predicted_zero,
    row_number() OVER (ORDER BY round(avg(abs(y - p)), 9), model)::INT AS mae_rank
FROM ranked
GROUP BY model
