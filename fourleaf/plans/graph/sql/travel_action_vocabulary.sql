SELECT row_number() OVER (ORDER BY count(*) DESC, action)::INT AS rank, action, count(*) AS n
FROM graph_edges
WHERE edge_type = 'RELATED_TO' AND regexp_matches(lower(action), 'flew|flight|travel|board|plane|jet|aircraft|pilot')
GROUP BY action
QUALIFY rank <= 50
