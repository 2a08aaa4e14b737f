-- uses: entity_relations
WITH flagged AS (
    SELECT * EXCLUDE (claim_id), lower(coalesce(action, '')) AS phrase, concat(src_name, dst_name) AS names,
        regexp_matches(phrase, 'pay|paid|transfer|wire|fund|settle|loan|cheque|cash|dollar|donat|[$€£]') AS core,
        coalesce(regexp_matches(action, 'paid|[$]|money|transfer') OR contains(dst_name, '$'), false) AS by_keywords,
        core OR regexp_matches(phrase, 'euro/|pound/') OR regexp_matches(names, '[$€£]') AS by_broad,
        by_broad OR contains(phrase, 'money') AS by_flow,
        core OR regexp_matches(phrase, 'money|euro|pound') OR contains(names, '$') AS by_detail
    FROM entity_relations
)
SELECT * EXCLUDE (phrase, names, core) FROM flagged WHERE by_keywords OR by_flow OR by_detail
