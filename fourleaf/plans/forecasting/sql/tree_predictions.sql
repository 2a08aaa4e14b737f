-- Raw predictions from the `trees` of the final model, for `feature_values` of (cust_id, fold, feature, value).
WITH RECURSIVE visits AS (
    SELECT cust_id, trees.*
    FROM (SELECT DISTINCT cust_id, fold FROM feature_values) JOIN trees USING (fold)
    WHERE node = 0
    UNION ALL
    SELECT visits.cust_id, trees.*
    FROM visits
    JOIN feature_values own ON own.cust_id = visits.cust_id AND own.feature = visits.feature
    JOIN trees ON trees.fold = visits.fold AND trees.round = visits.round
        AND trees.node = if(own.value <= visits.threshold, visits.left_node, visits.right_node)
)
SELECT cust_id, greatest(sum(value), 0) AS raw_prediction
FROM visits
GROUP BY cust_id
