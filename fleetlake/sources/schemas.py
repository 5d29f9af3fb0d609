"""Declared schemas of the input tables. All timestamps are UTC, stored without a time zone."""

SCHEMAS = {
    "metric_samples": "instance string, metric string, labels string, ts timestamp_ntz, sample_value double",
    "host_samples": "instance string, metric string, labels string, ts timestamp_ntz, sample_value double",
    "log_lines": "instance string, job string, file_path string, line_no bigint, line_text string",
    "app_events": """
        event_id bigint, event_type string, severity string, origin string, user_id bigint, payload string,
        processed boolean, created_at timestamp_ntz, processed_at timestamp_ntz, received_at timestamp_ntz""",
    "app_logs": """
        log_id bigint, logged_at timestamp_ntz, log_level string, application string, environment string,
        server_name string, message string, http_method string, http_status int, endpoint string, response_ms int,
        cache_hit boolean, user_name string, ip_address string, stack_trace string, extra string""",
    "log_corrections": """
        request_id bigint, log_id bigint, field_name string, new_value string, requested_at timestamp_ntz""",
    "statement_stats": """
        snapshot_id bigint, instance string, captured_at timestamp_ntz, queryid bigint, query_text string,
        calls bigint, total_ms double, mean_ms double, max_ms double, stddev_ms double, rows_out bigint,
        blks_hit bigint, blks_read bigint, temp_blks bigint, io_ms double, wal_bytes bigint""",
    "session_samples": """
        instance string, captured_at timestamp_ntz, pid int, user_name string, db_name string, app_name string,
        client_addr string, state string, wait_type string, wait_event string, ticks int, queryid bigint,
        query_text string, backend_start timestamp_ntz, xact_start timestamp_ntz, query_start timestamp_ntz,
        blocked_by array<int>,
        lock_list array<struct<lock_type string, relation_name string, lock_mode string, is_granted boolean>>""",
    "instance_catalogs": """
        instance string, captured_at timestamp_ntz, copy_of string, xid_age bigint, archive_failures int,
        wal_lsn string,
        setting_list array<struct<setting_name string, setting string>>,
        extension_list array<string>,
        public_acl array<string>,
        role_list array<struct<
            role_name string, can_login boolean, is_super boolean, conn_limit int, valid_until timestamp_ntz,
            hash_prefix string, config array<string>, member_of array<string>>>,
        grant_list array<struct<grantee string, schema_name string, relation_name string, privilege string>>,
        relation_list array<struct<
            schema_name string, relation_name string, live_rows bigint, dead_rows bigint, last_vacuum timestamp_ntz,
            last_autovacuum timestamp_ntz, data_bytes bigint, seq_scans bigint, blks_hit bigint, blks_read bigint,
            rls_on boolean, rls_forced boolean, policy_count int,
            column_list array<struct<column_name string, data_type string, is_nullable boolean>>,
            index_list array<struct<index_name string, key_columns array<string>, index_bytes bigint, scans bigint>>>>,
        routine_list array<struct<schema_name string, routine_name string, is_definer boolean, config array<string>>>,
        job_list array<struct<
            job_name string, is_active boolean,
            runs array<struct<run_no int, started_at timestamp_ntz, ended_at timestamp_ntz, status string>>>>,
        replica_list array<struct<
            replica_name string, state string, sent_lsn string, write_lsn string, flush_lsn string, replay_lsn string,
            replay_lag_s double>>,
        slot_list array<struct<slot_name string, is_active boolean, restart_lsn string>>""",
    "extension_versions": "instance string, extension_name string, installed_version string, default_version string",
    "shop_orders": """
        order_id bigint, order_no string, customer_id bigint, status string, payment_method string,
        total decimal(10,2), discount decimal(10,2), tax decimal(10,2), payment string, ship_address string,
        notes string, active_flag tinyint, created_at timestamp_ntz, updated_text string,
        order_lines array<struct<sku string, quantity int, unit_price decimal(10,2)>>""",
    "order_changes": """
        change_id bigint, node string, target_table string, op string, order_id bigint, commit_ts timestamp_ntz,
        replicated_at timestamp_ntz, actor_id bigint, old_customer_id bigint, old_status string,
        old_total decimal(10,2), new_customer_id bigint, new_status string, new_total decimal(10,2)""",
    "geo_features": """
        feature_id bigint, layer string, code string, feature_name string, category string, city string,
        rating double, population int, care_level int, is_active boolean, cost_min double, reverse_cost_min double,
        shape array<struct<lon double, lat double>>""",
    "gps_traces": """
        trace_id bigint, vehicle_id bigint, ts timestamp_ntz, lon double, lat double, speed_kmh double,
        heading double, altitude_m double""",
    "vector_records": """
        record_id bigint, kind string, code string, title string, body string, category string, price decimal(10,2),
        model_name string, seen_codes array<string>, created_at timestamp_ntz, embedding array<float>""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}
