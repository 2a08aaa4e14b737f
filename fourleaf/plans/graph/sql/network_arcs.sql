-- uses: cotravel_network, visit_network, money_flow_network
SELECT * FROM (
    SELECT 'cotravel' AS network, src, dst, count(*) AS weight FROM cotravel_network GROUP BY src, dst
    UNION ALL SELECT 'visits', entity_id, location_id, weight FROM visit_network
    UNION ALL SELECT 'money', src, dst, n_transactions FROM money_flow_network
)
WHERE src <> dst
