WITH periods AS (
    SELECT domain_uuid, domain_name,
        min(retention_days) FILTER (schedule_name = 'daily') AS daily_days,
        min(retention_days) FILTER (schedule_name = 'proposed') AS proposed_days
    FROM policy_scope GROUP BY ALL
)
SELECT p.*,
    count(*) FILTER (age >= proposed_days AND (age >= daily_days) IS NOT TRUE) AS rows_newly_purged,
    count(*) FILTER (age >= daily_days AND (age >= proposed_days) IS NOT TRUE) AS rows_spared
FROM periods p LEFT JOIN (FROM records WHERE table_name = 'xml_cdr') USING (domain_uuid)
WHERE daily_days IS DISTINCT FROM proposed_days
GROUP BY ALL
