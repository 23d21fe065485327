SELECT
    CASE WHEN age >= 90 THEN DATE '2025-01-01' WHEN age >= 89 THEN DATE '2025-01-02'
        ELSE DATE '2025-01-06' END AS run_date,
    table_name, domain_uuid, count(*) AS rows_purged, max(row_time) AS newest_purged
FROM records
WHERE table_name IN ('call_recordings', 'xml_cdr') AND known AND age >= 85
GROUP BY ALL
