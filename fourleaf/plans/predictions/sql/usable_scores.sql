SELECT model, split, cust_id, if(split = 'oof', any_value(revenue_2018_2019), NULL) AS y, greatest(max(prediction), 0) AS p
FROM model_predictions LEFT JOIN customer_targets USING (cust_id)
WHERE cust_id IS NOT NULL AND prediction IS NOT NULL AND (split <> 'oof' OR revenue_2018_2019 IS NOT NULL)
GROUP BY model, split, cust_id
