WITH governing AS (
    SELECT DISTINCT ON (schedule_name, domain_uuid) *
    FROM policy_scope ORDER BY retention_days, policy_id
)
SELECT s.policy_id, s.domain_uuid, s.schedule_name, s.retention_days AS granted_days,
    g.policy_id AS governing_policy_id, g.retention_days AS governing_days,
    (SELECT count(*) FROM records r
        WHERE table_name = 'xml_cdr' AND r.domain_uuid = s.domain_uuid
            AND age >= g.retention_days AND age < s.retention_days) AS cdr_rows_lost
FROM policy_scope s JOIN governing g USING (schedule_name, domain_uuid)
WHERE s.scope_mode = 'include' AND g.retention_days < s.retention_days
