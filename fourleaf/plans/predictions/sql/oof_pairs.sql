SELECT model, cust_id, revenue_2018_2019 AS y, greatest(prediction, 0) AS p
FROM model_predictions JOIN customer_targets USING (cust_id)
WHERE split = 'oof' AND prediction IS NOT NULL AND revenue_2018_2019 IS NOT NULL AND model IN (
    SELECT model FROM model_predictions WHERE split = 'oof' GROUP BY model HAVING count(cust_id) = count(DISTINCT cust_id))
