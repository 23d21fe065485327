SELECT caller_number, count(*) AS records_held,
    count(*) FILTER (NOT known OR row_time IS NULL) AS records_stuck,
    CASE WHEN records_stuck = 0 THEN greatest(90 - min(age), 0) END AS last_run_number
FROM (SELECT DISTINCT * FROM records WHERE caller_number <> '')
GROUP BY caller_number
