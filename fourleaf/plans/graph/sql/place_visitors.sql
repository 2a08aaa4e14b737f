-- uses: entity_placements, node_name_search
SELECT * EXCLUDE (claims), claims AS mentions FROM entity_placements
WHERE location_id IN (SELECT node_id FROM node_name_search)
