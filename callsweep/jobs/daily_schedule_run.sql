WITH credited AS (
    SELECT table_name, (
        SELECT min(policy_id) FROM policy_scope s
        WHERE schedule_name = 'daily' AND s.domain_uuid = r.domain_uuid AND age >= retention_days
    ) AS policy_id
    FROM records r
    UNION ALL
    SELECT 'log_files', (
        SELECT min(policy_id) FROM valid_policies
        WHERE schedule_name = 'daily' AND epoch_us(TIMESTAMP '2025-01-01') - epoch_us(mtime)
            >= retention_days::HUGEINT * 86400000000
    )
    FROM rotated_logs
), lines AS (
    SELECT policy_id, policy_id IN (SELECT policy_id FROM valid_policies) AS is_valid,
        unnest((SELECT list(table_name) || ['log_files'] FROM record_table_names)) AS table_name
    FROM retention_policies WHERE schedule_name = 'daily'
)
SELECT l.policy_id, l.table_name, is_valid, count(c.policy_id) AS rows_purged
FROM lines l LEFT JOIN credited c ON c.policy_id = l.policy_id AND c.table_name = l.table_name
GROUP BY ALL
