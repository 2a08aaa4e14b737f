-- uses: entity_relations
SELECT * FROM entity_relations
WHERE lower(action) IN ('flew with', 'flew on', 'traveled with')
    AND NOT regexp_matches(lower(src_name || ' ' || dst_name), 'jet|plane|aircraft|airline|boeing|gulfstream')
