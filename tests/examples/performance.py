"""Test cases for jobs on sessions, locks, wait events and statement statistics."""

from tests.examples import Example, at, rows

CAPTURE = {"instance": "db", "captured_at": at()}
HELD, WANTED, ON_ROW, UNNAMED = rows(
    "lock_type relation_name lock_mode is_granted",
    ("relation", "t", "ShareLock", True),
    ("relation", "t", "ShareLock", False),
    ("tuple", "t", "ExclusiveLock", False),
    ("advisory", None, None, True),
)
# PID 1 blocks 2 and 3, which also block each other; 4 is a background process. An earlier snapshot contains only PID 2.
SESSIONS = [
    *rows(
        "pid user_name state wait_type wait_event ticks query_start blocked_by lock_list client_addr",
        (
            1,
            "zoe",
            "idle in transaction",
            None,
            None,
            50,
            at(-5),
            None,
            [HELD, HELD],
            "010.1.2.3",
        ),
        (
            2,
            "Zed",
            "active",
            "Lock",
            "tuple",
            10,
            at(-5),
            [1, 1, 3, 99],
            [WANTED],
            "10.1.2.255",
        ),
        (
            3,
            None,
            "active",
            "Lock",
            "tuple",
            10,
            at(-5, seconds=-1),
            [1, 2, None],
            [ON_ROW, None],
            "10.1.2.256",
        ),
        (4, None, None, None, None, 0, None, [], [UNNAMED], None),
        queryid=7,
        **CAPTURE,
    ),
    dict(
        instance="db",
        captured_at=at(-1),
        pid=2,
        state="idle",
        wait_type="IO",
        wait_event="read",
        ticks=30,
        queryid=7,
    ),
]
SESSION_TABLES = {"session_samples": SESSIONS}
STATEMENTS = rows(
    "snapshot_id queryid query_text calls total_ms mean_ms blks_hit blks_read temp_blks wal_bytes",
    (1, 7, "select 1", 10, 1000.0, 100.0, 500, 0, 0, None),
    (2, 8, "select 2", 11, 1000.0, 1000.0, 450, 150, 128, 1048576),
    (3, 9, "from PG_STAT_STATEMENTS", 99, 5000.0, 5000.0, 1900, 0, 999, 1),
    (4, 9, None, 99, 5000.0, 5000.0, 0, 0, 999, 1),
    stddev_ms=101.0,
    rows_out=1,
    io_ms=0.0,
    **CAPTURE,
)
STATEMENT_AND_SESSION_TABLES = {"statement_stats": STATEMENTS, **SESSION_TABLES}

EXAMPLES = [
    Example(
        "blocking_pairs",
        SESSION_TABLES,
        "blocked_pid blocking_pid blocking_user wait_s",
        [
            (2, 1, "zoe", 300.0),
            (2, 3, None, 300.0),
            (3, 1, "zoe", 301.0),
            (3, 2, "Zed", 301.0),
        ],
    ),
    Example(
        "blocking_tree",
        SESSION_TABLES,
        "chain depth user_name",
        [
            ("1", 0, "zoe"),
            ("1>2", 1, "Zed"),
            ("1>3", 1, None),
            ("1>2>3", 2, None),
            ("1>3>2", 2, "Zed"),
        ],
    ),
    Example(
        "contended_relations",
        SESSION_TABLES,
        "relation_name lock_count waiting held user_names",
        [("t", 3, 1, 2, "Zed, zoe")],
    ),
    Example(
        "lock_inventory",
        SESSION_TABLES,
        "object_name strength lock_count waiting max_age_s",
        [
            ("t", 5, 3, 1, 300.0),
            ("t:fila", 7, 1, 1, 301.0),
            ("advisory", None, 1, 0, None),
        ],
    ),
    Example(
        "instance_health_dashboard",
        SESSION_TABLES,
        "sessions active idle idle_in_tx blocked max_active_s lock_count locks_waiting max_wait_s light",
        [
            (4, 2, 0, 1, 2, 301.0, 5, 2, 301.0, "red"),
            (1, 0, 1, 0, 0, None, 0, 0, 0.0, "green"),
        ],
    ),
    Example(
        "long_running_queries",
        SESSION_TABLES,
        "pid sightings duration_s user_name",
        [(3, 1, 301.0, None)],
    ),
    Example(
        "sessions_by_subnet",
        SESSION_TABLES,
        "prefix_bits subnet sessions",
        [
            (32, "10.1.2.3/32", 1),
            (32, "10.1.2.255/32", 1),
            (24, "10.1.2.0/24", 2),
            (32, "10.1.2.256", 1),
            (24, "10.1.2.256", 1),
        ],
    ),
    Example(
        "session_monitor_stream",
        SESSION_TABLES,
        "place pid wait_type waits_so_far",
        [(1, 3, "Lock", 1), (2, 1, "CPU", 0), (3, 2, "Lock", 2)],
    ),
    Example(
        "metrics_export_stream",
        {"session_samples": SESSIONS[2:4]},
        "metric labels sample_value",
        [
            ("pg_stat_activity_count", 'state="active"', 1.0),
            ("pg_stat_activity_count", 'state=""', 1.0),
            ("pg_stat_activity_max_duration_seconds", 'state="active"', 301.0),
            ("pg_locks_count", 'granted="false",mode="ExclusiveLock"', 1.0),
            ("pg_blocking_queries_blocked_count", "", 0.0),
        ],
    ),
    Example(
        "connection_usage",
        {
            **SESSION_TABLES,
            "instance_catalogs": [
                dict(
                    CAPTURE,
                    setting_list=rows(
                        "setting_name setting", ("max_connections", "08")
                    ),
                )
            ],
        },
        "state connections max_age_s limit_pct",
        [
            ("active", 2, 301.0, 25.0),
            ("idle in transaction", 1, 300.0, 12.5),
            (None, 1, None, 12.5),
        ],
    ),
    Example(
        "wait_profile",
        SESSION_TABLES,
        "wait_type wait_event ticks sessions top_pid pct",
        [
            ("CPU", "-", 50, 2, 1, 50.0),
            ("Lock", "tuple", 20, 2, 2, 20.0),
            ("IO", "read", 30, 1, 2, 30.0),
        ],
    ),
    Example(
        "wait_diagnosis",
        SESSION_TABLES,
        "ticks io_pct lock_pct cpu_pct dominant io_verdict lock_contended",
        [(100, 30.0, 20.0, 50.0, "CPU", "ATENCION", False)],
    ),
    Example(
        "wait_category_shares",
        SESSION_TABLES,
        "category pct",
        [("CPU", 50.0), ("I/O", 30.0), ("Lock", 20.0)],
    ),
    Example(
        "process_wait_history",
        SESSION_TABLES,
        "place pid wait_event",
        [(1, 2, "read"), (2, 2, "tuple"), (3, 3, "tuple")],
    ),
    Example(
        "waits_by_statement",
        STATEMENT_AND_SESSION_TABLES,
        "place queryid wait_event ticks",
        [(1, 7, "read", 30), (2, 7, "tuple", 20)],
    ),
    Example(
        "slow_statements_with_waits",
        STATEMENT_AND_SESSION_TABLES,
        "snapshot_id wait_type wait_event ticks",
        [(1, "IO", "read", 30), (1, "Lock", "tuple", 20), (2, "-", "-", 0)],
    ),
    Example(
        "statement_rankings",
        STATEMENT_AND_SESSION_TABLES,
        "ranking place snapshot_id score time_pct tier unstable",
        [
            ("total_time", 1, 1, 1000.0, 50.0, "OK", True),
            ("total_time", 2, 2, 1000.0, 50.0, "ATENCION", False),
            ("mean_time", 1, 2, 1000.0, 50.0, "ATENCION", False),
            ("mean_time", 2, 1, 100.0, 50.0, "OK", True),
            ("disk_reads", 1, 2, 150.0, 100.0, "ATENCION", False),
            ("temp_mb", 1, 2, 1.0, 100.0, "ATENCION", False),
            ("frequency", 1, 2, 11.0, 100.0, "ATENCION", False),
            ("wal_mb", 1, 2, 1.0, 100.0, "ATENCION", False),
            ("cache_hit", 1, 2, 75.0, 100.0, "ATENCION", False),
        ],
    ),
    Example(
        "statement_totals",
        STATEMENT_AND_SESSION_TABLES,
        "statements calls temp_blks exec_minutes avg_mean_ms cache_hit_pct wal_mb",
        [(2, 21, 128, 1 / 30, 550.0, 950 / 11, 1.0)],
    ),
    Example(
        "performance_alerts",
        STATEMENT_AND_SESSION_TABLES,
        "alert_type snapshot_id measure severity",
        [
            ("slow_query", 2, 1000.0, "CRITICO"),
            ("temp_files", 2, 128.0, "ATENCION"),
            ("low_cache_hit", None, 95.0, "ATENCION"),
        ],
    ),
]
