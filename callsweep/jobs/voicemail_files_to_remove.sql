SELECT dir_path, file_name, size_bytes, count(*) AS messages_matched
FROM message_files
WHERE purged AND NOT listed
GROUP BY ALL
