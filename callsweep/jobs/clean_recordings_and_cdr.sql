SELECT table_name, row_uuid, domain_name, row_time, file_path
FROM records
WHERE table_name IN ('call_recordings', 'xml_cdr') AND purged AND NOT listed
