-- uses: usable_scores
WITH members AS (SELECT model FROM usable_scores GROUP BY model HAVING count(DISTINCT split) = 2)
SELECT split, cust_id, count(*)::INT AS n_models, median(p) AS prediction
FROM usable_scores JOIN members USING (model)
GROUP BY split, cust_id
HAVING count(*) = (SELECT count(*) FROM members)
