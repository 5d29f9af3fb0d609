SELECT *, coalesce(list_sum([i.index_bytes FOR i IN index_list]), 0)::BIGINT AS index_bytes,
       coalesce(list_sum([i.scans FOR i IN index_list]), 0) AS index_scans, data_bytes + index_bytes AS total_bytes
FROM ({{all_relations}})
