SELECT domain_uuid, count(*) FILTER (purged) AS archived_rows,
    count(*) FILTER (NOT purged OR granted) AS live_rows,
    count(*) FILTER (purged AND granted) AS restored_rows
FROM (
    SELECT *, domain_name = 'alder.example' AND row_time > TIMESTAMP '2024-07-05' AS granted
    FROM records WHERE table_name = 'xml_cdr'
)
GROUP BY ALL
