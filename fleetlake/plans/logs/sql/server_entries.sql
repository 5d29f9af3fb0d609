SELECT * FROM ({{parsed_server_lines}}) WHERE parsed
