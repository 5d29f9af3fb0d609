SELECT instance, j.job_name, r.run_no, r.started_at, r.ended_at, r.status,
       epoch(r.ended_at - r.started_at) AS duration_s,
       row_number() OVER (PARTITION BY instance ORDER BY r.started_at DESC NULLS LAST, j.job_name, r.run_no DESC)::INT
           AS place
FROM instance_catalogs, unnest(job_list) AS jobs (j), unnest(j.runs) AS history (r)
QUALIFY place <= 20
