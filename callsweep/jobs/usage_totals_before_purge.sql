SELECT domain_uuid, date_trunc('month', start_stamp)::DATE AS call_month, direction,
    count(*) AS legs, coalesce(sum(billsec) FILTER (billsec > 0), 0)::BIGINT AS billed_seconds,
    count(record_path || record_name) AS recorded_legs
FROM legs
WHERE purged
GROUP BY ALL
