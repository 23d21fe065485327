WITH lines AS (
    SELECT unnest((SELECT list(DISTINCT schedule_name) FROM retention_policies)) AS schedule_name,
        domain_uuid, domain_name
    FROM domains
), governing AS (
    SELECT DISTINCT ON (schedule_name, domain_uuid) * EXCLUDE (domain_name)
    FROM policy_scope ORDER BY retention_days, policy_id
)
SELECT l.*, policy_id, retention_days, 1735689600 - retention_days::BIGINT * 86400 AS cutoff_epoch,
    (SELECT min(retention_days) FROM valid_policies WHERE schedule_name = l.schedule_name)
        AS log_days
FROM lines l LEFT JOIN governing USING (schedule_name, domain_uuid)
