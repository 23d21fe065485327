SELECT table_name, scope_mode, count(*) FILTER (purged AND chosen) AS rows_purged,
    count(row_uuid) - rows_purged AS rows_kept,
    count(DISTINCT domain_uuid) FILTER (purged AND chosen) AS tenants_hit
FROM (
    SELECT *, unnest(['include', 'exclude', 'all', 'none']) AS scope_mode,
        unnest([listed, NOT listed, true, false]) AS chosen
    FROM record_table_names LEFT JOIN records USING (table_name)
)
GROUP BY table_name, scope_mode
