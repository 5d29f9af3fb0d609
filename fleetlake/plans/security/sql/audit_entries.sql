SELECT instance, file_path, line_no, logged_at, user_name, split_part(message, ',', 5) AS operation,
       nullif(split_part(message, ',', 7), '') AS object_name
FROM ({{server_entries}})
WHERE starts_with(message, 'AUDIT: ') AND len(string_split(message, ',')) >= 7
