WITH jobs AS (SELECT instance, j.* FROM (SELECT instance, unnest(job_list) AS j FROM instance_catalogs)),
history AS (SELECT instance, job_name, r.* FROM (SELECT instance, job_name, unnest(runs) AS r FROM jobs))
SELECT instance, job_name, is_active, count(run_no) OVER job AS run_count,
       count(*) FILTER (status = 'failed') OVER job AS failures,
       max(started_at) FILTER (status = 'failed') OVER job AS last_failure_at,
       started_at AS last_started_at, status AS last_status, epoch(ended_at - started_at) AS last_duration_s
FROM jobs LEFT JOIN history USING (instance, job_name)
WINDOW job AS (PARTITION BY instance, job_name)
QUALIFY row_number() OVER (job ORDER BY started_at DESC NULLS LAST, run_no DESC) = 1
