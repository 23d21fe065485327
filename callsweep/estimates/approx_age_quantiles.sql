SELECT table_name, domain_uuid, row_count, ages[(row_count * 50 + 99) // 100] AS p50_days,
    ages[(row_count * 90 + 99) // 100] AS p90_days, ages[(row_count * 99 + 99) // 100] AS p99_days
FROM (
    SELECT table_name, domain_uuid, count(*) AS row_count, list(age ORDER BY age) AS ages
    FROM records WHERE known AND age >= 0 GROUP BY ALL
)
