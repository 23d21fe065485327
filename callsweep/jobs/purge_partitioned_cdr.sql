SELECT row_time::DATE AS start_day, count(*) AS rows_before,
    count(*) FILTER (NOT purged) AS rows_after,
    CASE WHEN bool_and(purged) THEN 'dropped' WHEN bool_or(purged) THEN 'rewritten'
        ELSE 'untouched' END AS outcome
FROM records
WHERE table_name = 'xml_cdr'
GROUP BY ALL
