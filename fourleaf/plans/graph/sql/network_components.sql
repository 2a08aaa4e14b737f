-- uses: network_arcs
WITH RECURSIVE links AS (
    SELECT network, unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM network_arcs
), reach (network, node_id, origin) AS (
    SELECT network, here, here FROM links
    UNION
    SELECT reach.network, there, origin FROM reach JOIN links ON links.network = reach.network AND here = node_id
    WHERE origin < there
), members AS (
    SELECT network, node_id, min(origin) AS component, count(*) OVER (PARTITION BY network, min(origin)) AS component_size
    FROM reach GROUP BY network, node_id
)
SELECT *, rank() OVER (PARTITION BY network ORDER BY component_size DESC, component) = 1 AS in_giant FROM members
