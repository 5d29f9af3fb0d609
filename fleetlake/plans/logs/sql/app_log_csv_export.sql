SELECT logged_at, http_method, message FROM app_logs WHERE log_level = 'INFO'
