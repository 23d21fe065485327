SELECT domain_uuid, table_name, d.domain_name, count(*) FILTER (age >= 0) AS rows_purged,
    count(row_uuid) FILTER (row_time IS NULL) AS rows_undated,
    count(*) FILTER (age < 0) AS rows_future
FROM (
    SELECT *, unnest((SELECT list(table_name) FROM record_table_names)) AS table_name
    FROM domains WHERE NOT domain_enabled
) d LEFT JOIN records USING (domain_uuid, table_name)
GROUP BY ALL
