WITH samples AS ({{finite_samples}}), measured AS (FROM samples), in_runs AS ({{ruled_points}})
FROM ({{run_transitions}})
