WITH daily AS (
    SELECT domain_uuid, (row_time - INTERVAL 1 MICROSECOND)::DATE + 91 AS due_date,
        count(*) AS rows_due
    FROM records WHERE table_name = 'xml_cdr' AND known AND row_time IS NOT NULL GROUP BY ALL
)
SELECT d.domain_uuid, d.due_date, d.rows_due, median(coalesce(e.rows_due, 0)) AS usual_rows
FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM daily WHERE rows_due >= 5) d
LEFT JOIN daily e ON e.domain_uuid = d.domain_uuid AND e.due_date = d.due_date - back
GROUP BY ALL
HAVING d.rows_due > 4 * usual_rows
