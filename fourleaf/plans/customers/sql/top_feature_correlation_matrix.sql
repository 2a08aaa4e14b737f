-- uses: feature_label_correlation
WITH chosen AS (
    SELECT * FROM train_values
    WHERE (variable = 'revenue_2018_2019' AND (SELECT min(y) < max(y) FROM train_values)) OR variable IN (
        SELECT feature FROM feature_label_correlation WHERE correlation IS NOT NULL
        ORDER BY round(abs(correlation), 9) DESC, feature LIMIT 14)
)
SELECT a.variable AS variable_a, b.variable AS variable_b, corr(a.value, b.value) AS correlation
FROM chosen a JOIN chosen b USING (cust_id)
GROUP BY ALL
