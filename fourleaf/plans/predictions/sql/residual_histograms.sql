-- uses: oof_pairs
WITH bins AS (
    SELECT model, unnest(range(50))::INT AS bin, if(min(y - p) = max(y - p), 0.5, 0) AS margin,
        min(y - p) - margin AS lo, max(y - p) + margin AS hi
    FROM oof_pairs GROUP BY model
)
SELECT model, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    count(*) FILTER (least(49, floor(50 * (y - p - lo) / (hi - lo) + 1e-9)) = bin) AS n_customers
FROM bins JOIN oof_pairs USING (model)
GROUP BY model, bin, lo, hi
