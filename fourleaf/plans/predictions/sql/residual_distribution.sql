-- uses: oof_pairs
WITH boxes AS (
    SELECT model, quantile_cont(y - p, 0.25) AS q1, quantile_cont(y - p, 0.5) AS median, quantile_cont(y - p, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM oof_pairs GROUP BY model
)
SELECT model, count(*) AS n, q1, median, q3,
    min(y - p) FILTER (y - p >= low) AS whisker_low, max(y - p) FILTER (y - p <= high) AS whisker_high,
    count(*) FILTER (y - p < low) AS n_below, count(*) FILTER (y - p > high) AS n_above
FROM boxes JOIN oof_pairs USING (model)
GROUP BY model, q1, median, q3
