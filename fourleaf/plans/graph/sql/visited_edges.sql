-- uses: cotravel_network, entity_placements
SELECT * EXCLUDE (claims), claims AS weight FROM entity_placements
WHERE claims >= 2 AND entity_id IN (SELECT unnest([src, dst]) FROM cotravel_network)
    AND lower(location_name) NOT IN ('unspecified', 'email', 'united states', 'europe', 'florida', 'washington')
