-- uses: usable_scores
WITH kinks AS (
    SELECT DISTINCT model, greatest(y / p, 0) AS f FROM usable_scores WHERE split = 'oof' AND p > 0
), errors AS (
    SELECT model, f, avg(abs(y - f * p)) AS mae FROM kinks JOIN usable_scores USING (model) GROUP BY model, f
), factors AS (
    SELECT model, coalesce(first(f ORDER BY round(mae, 11), f), 1) AS factor
    FROM (SELECT DISTINCT model FROM usable_scores WHERE split = 'oof') LEFT JOIN errors USING (model)
    GROUP BY model
)
SELECT model, split, cust_id, factor, factor * p AS prediction FROM usable_scores JOIN factors USING (model)
