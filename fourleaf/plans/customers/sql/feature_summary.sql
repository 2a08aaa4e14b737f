-- uses: train_values
SELECT variable, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance, stddev_samp(value) AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS maximum,
    CASE WHEN n < 3 THEN NULL WHEN minimum = maximum THEN 0 ELSE skewness(value) END AS skew,
    avg((abs(value) < 1e-9)::INT) AS zero_share
FROM train_values
GROUP BY variable
