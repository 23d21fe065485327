SELECT table_name, retention_days, count(row_uuid) AS table_rows,
    count(*) FILTER (known AND age >= retention_days) AS estimated_purged
FROM (SELECT *, unnest([90, 180, 365]) AS retention_days FROM record_table_names)
LEFT JOIN records USING (table_name)
GROUP BY ALL
