WITH lines AS (
    SELECT table_name, (SELECT count(*) FROM records WHERE table_name = t.table_name) AS size,
        unnest(range(731))::INT AS retention_days
    FROM record_table_names t
)
SELECT l.table_name, retention_days, count(row_uuid) AS rows_purged,
    size - count(row_uuid) AS rows_kept, count(DISTINCT domain_uuid) AS tenants_hit
FROM lines l LEFT JOIN (FROM records WHERE known) r
    ON r.table_name = l.table_name AND age >= retention_days
GROUP BY l.table_name, retention_days, size
