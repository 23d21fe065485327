WITH RECURSIVE links AS (
    SELECT xml_cdr_uuid AS one, originating_leg_uuid AS other
    FROM legs WHERE originating_leg_uuid IN (SELECT xml_cdr_uuid FROM legs)
), reached(leg, other) AS (
    SELECT xml_cdr_uuid, xml_cdr_uuid FROM legs
    UNION
    SELECT leg, l.other
    FROM reached r JOIN (FROM links UNION SELECT other, one FROM links) l ON l.one = r.other
)
SELECT call_uuid, count(*) FILTER (purged) AS legs_purged,
    count(*) FILTER (NOT purged) AS legs_kept, count(DISTINCT domain_uuid) AS tenant_count,
    min(start_stamp) AS first_start, max(start_stamp) AS last_start
FROM legs JOIN (SELECT leg, min(other) AS call_uuid FROM reached GROUP BY ALL) ON leg = xml_cdr_uuid
GROUP BY ALL
HAVING legs_purged > 0 AND legs_kept > 0
