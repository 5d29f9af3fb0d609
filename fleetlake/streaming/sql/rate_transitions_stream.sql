WITH samples AS (SELECT ts FROM (FROM metric_samples UNION ALL FROM host_samples) WHERE isfinite(sample_value)),
measured AS ({{rate_points}}),
points AS (FROM measured),
in_runs AS ({{points_in_runs}})
FROM ({{run_transitions}})
