WITH rules (alert_name, job, text, minutes) AS (VALUES
    ('ArchiveFailed', 'server', 'archive command failed', 5),
    ('DeadlockInLogs', 'server', 'deadlock detected', 5),
    ('BackupErrors', 'backup', 'FAIL', 60)
),
stamped AS (
    SELECT DISTINCT *, regexp_extract(line_text, '^\[?(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)', 1) AS stamp FROM log_lines
),
timed AS (
    SELECT *, last_value(CASE WHEN stamp NOT LIKE '0000%' THEN try_strptime(stamp, '%Y-%m-%d %H:%M:%S') END IGNORE NULLS)
                  OVER (PARTITION BY instance, file_path ORDER BY line_no) AS logged_at
    FROM stamped
),
counted AS (
    SELECT alert_name, instance, file_path, line_no,
           date_trunc('minute', logged_at + INTERVAL 59 SECOND) + to_minutes(unnest(range(minutes))) AS minute
    FROM timed JOIN rules USING (job)
    WHERE contains(line_text, text) AND logged_at IS NOT NULL
),
stretches AS (
    SELECT *, count(*) OVER (PARTITION BY alert_name, instance, minute) AS in_window,
           minute - to_minutes(dense_rank() OVER (PARTITION BY alert_name, instance ORDER BY minute)) AS stretch
    FROM counted
)
SELECT alert_name, instance, min(minute) AS fired_at, max(minute) + INTERVAL 1 MINUTE AS resolved_at,
       max(in_window) AS peak_count, count(DISTINCT (file_path, line_no)) AS line_count
FROM stretches
GROUP BY alert_name, instance, stretch
