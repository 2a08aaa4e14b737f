-- uses: cotravel_network, money_edges
WITH activity AS (
    SELECT node_id, name,
        (SELECT count(*) FROM cotravel_network WHERE node_id IN (src, dst)) AS travel_activity,
        (SELECT count(*) FROM money_edges WHERE by_flow AND node_id IN (src, dst)) AS money_activity
    FROM graph_nodes WHERE label = 'Entity'
)
SELECT *, CASE WHEN travel_activity > 0 AND money_activity > 0 THEN 'both'
               WHEN travel_activity > 0 THEN 'travel_only' ELSE 'money_only' END AS layer
FROM activity WHERE travel_activity + money_activity > 0
