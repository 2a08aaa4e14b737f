-- uses: train_values
WITH measured AS (
    SELECT variable AS feature, CASE WHEN min(value) < max(value) AND min(y) < max(y) THEN corr(value, y) END AS correlation
    FROM train_values WHERE variable <> 'revenue_2018_2019' GROUP BY variable
)
SELECT *, row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature)::INT AS rank FROM measured
