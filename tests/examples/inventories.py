"""Test cases for maintenance, replication and security checks on instance inventories."""

from tests.awkward import INF
from tests.examples import Example, at, rows


def inventory(**overrides: object) -> dict[str, list[dict]]:
    return {
        "instance_catalogs": [
            dict(instance="db", captured_at=at(), xid_age=0, archive_failures=0)
            | overrides
        ]
    }


def settings(**values: str | None) -> list[dict]:
    return rows("setting_name setting", *values.items())


def relation(name: str, **overrides: object) -> dict:
    default_stats = dict.fromkeys(
        "live_rows dead_rows data_bytes seq_scans blks_hit blks_read".split(), 0
    )
    return default_stats | dict(schema_name="raw", relation_name=name) | overrides


def results(**controls_by_result: str) -> list[tuple]:
    return [
        (control, result)
        for result, controls in controls_by_result.items()
        for control in controls.split()
    ]


def columns(*column_specs: tuple) -> list[dict]:
    return [
        relation(
            "t", column_list=rows("column_name data_type is_nullable", *column_specs)
        )
    ]


INDEXES = rows(
    "index_name key_columns scans",
    *[
        ("b", ["x", "y"], 1),
        ("a", ["x", "y"], 1),
        ("c", ["y", "x"], 1),
        ("d", [], 0),
        ("e", [], 1),
    ],
    index_bytes=256,
)
STORAGE = inventory(
    relation_list=[
        relation("u", data_bytes=1280, blks_hit=1, blks_read=3),
        relation("t", index_list=INDEXES),
        relation("v", data_bytes=1023),
    ]
)
RUNS = rows(
    "run_no started_at ended_at status",
    (1, at(), at(1), "failed"),
    (2, at(), None, "running"),
    (3, None, at(), "Failed"),
)
JOBS = inventory(
    job_list=rows("job_name runs", ("nightly", RUNS), ("new", None), is_active=True)
)
REPLICAS = rows(
    "replica_name state sent_lsn replay_lsn replay_lag_s",
    ("a", "streaming", "0/ffffffff", "0/FFFFFFF0", 5.0),
    ("b", "catchup", "nonsense", None, None),
)
SLOTS = rows("slot_name is_active restart_lsn", ("s", False, "0/0"))
BUSY_SESSIONS = rows(
    "pid state xact_start",
    (1, "active", at(-5)),
    (2, "idle", at(-9)),
    (3, None, at(-9)),
    instance="db",
    captured_at=at(),
)

EXAMPLES = [
    Example(
        "index_review",
        STORAGE,
        "index_name unused duplicate_of",
        [("b", False, "a"), ("d", True, None)],
    ),
    Example(
        "storage_ranking",
        STORAGE,
        "place relation_name schema_bytes size_text index_scan_pct cache_hit_pct",
        [
            (1, "t", 3583, "1.3 KB", 80.0, 100.0),
            (2, "u", 3583, "1.3 KB", 0.0, 25.0),
            (3, "v", 3583, "1023.0 B", 0.0, 100.0),
        ],
    ),
    Example(
        "schema_summary",
        STORAGE,
        "table_count total_bytes cache_hit_pct size_text",
        [(3, 3583, 25.0, "3.5 KB")],
    ),
    Example(
        "scheduled_job_status",
        JOBS,
        "job_name run_count failures last_failure_at last_status last_duration_s",
        [("nightly", 3, 1, at(), "running", None), ("new", 0, 0, None, None, None)],
    ),
    Example(
        "scheduled_job_history",
        JOBS,
        "place run_no duration_s",
        [(1, 2, None), (2, 1, 60.0), (3, 3, None)],
    ),
    Example(
        "wraparound_risk",
        inventory(xid_age=1_500_000_000),
        "xids_left tier",
        [(600_000_000, "ATENCION")],
    ),
    Example(
        "replication_lag_report",
        inventory(wal_lsn="1/0", replica_list=REPLICAS, slot_list=SLOTS),
        "member sent_lag write_lag behind_bytes status",
        [
            ("a", 1, None, 16, "warning"),
            ("b", None, None, None, "no_data"),
            ("s", None, None, 2**32, "inactive"),
        ],
    ),
    Example(
        "catalog_metrics_export",
        inventory(wal_lsn="0/10", replica_list=REPLICAS, slot_list=SLOTS),
        "metric labels sample_value",
        [
            (
                "pg_replication_lag_replay_lag_seconds",
                'replica="a",state="streaming"',
                5.0,
            ),
            (
                "pg_replication_slots_detail_retained_bytes",
                'active="false",slot_name="s"',
                16.0,
            ),
        ],
    ),
    Example(
        "readiness_checks",
        inventory(
            xid_age=1_000_000_000,
            replica_list=REPLICAS,
            slot_list=SLOTS,
            setting_list=settings(max_connections="8", autovacuum_max_workers="0"),
        )
        | {"session_samples": BUSY_SESSIONS},
        "check_name measure result",
        [
            ("connections", 13, "PASS"),
            ("lock_waits", 0, "PASS"),
            ("autovacuum", None, "WARN"),
            ("long_transactions", 0, "PASS"),
            ("archiver", 0, "PASS"),
            ("wraparound", 1_000_000_000, "WARN"),
            ("inactive_slots", 1, "WARN"),
            ("streaming_replicas", 1, "WARN"),
        ],
    ),
    Example(
        "post_upgrade_validation",
        inventory(
            replica_list=rows("replay_lag_s", (30.5,), (INF,), state="streaming"),
            relation_list=[relation("t", blks_hit=8995, blks_read=1005)],
        )
        | {
            "session_samples": BUSY_SESSIONS,
            "extension_versions": 2
            * rows(
                "extension_name installed_version",
                ("a", "1.1"),
                ("b", None),
                instance="db",
                default_version="1.10",
            ),
        },
        "check_name measure result verdict",
        [
            ("streaming_replicas", 2.0, "PASS", "FAILED"),
            ("replication_lag", 31.0, "FAIL", "FAILED"),
            ("extensions", 1.0, "WARN", "FAILED"),
            ("cache_hit", 90.0, "PASS", "FAILED"),
            ("long_transactions", 0.0, "PASS", "FAILED"),
        ],
    ),
    Example(
        "migration_schema_compare",
        {
            "instance_catalogs": rows(
                "instance copy_of relation_list",
                (
                    "old",
                    "gone",
                    columns(
                        ("a", None, True),
                        ("b", "int", True),
                        ("c", None, True),
                        ("d", None, True),
                    ),
                ),
                (
                    "new",
                    "old",
                    columns(
                        ("A", None, True),
                        ("b", None, False),
                        ("c", None, False),
                        ("d", None, True),
                    ),
                ),
            )
        },
        "instance column_name difference",
        [
            ("new", "a", "only_source"),
            ("new", "A", "only_target"),
            ("new", "b", "type"),
            ("new", "c", "nullability"),
        ],
    ),
    Example(
        "migration_inventory_compare",
        {
            "instance_catalogs": rows(
                "instance copy_of extension_list setting_list relation_list",
                (
                    "old",
                    None,
                    ["x", "x"],
                    settings(ssl="on", port=None),
                    [relation("t", live_rows=2)],
                ),
                (
                    "new",
                    "old",
                    None,
                    settings(ssl=None, port=None),
                    [relation("t", live_rows=1)],
                ),
            )
        },
        "name difference source_value target_value",
        [
            ("x", "only_source", "installed", None),
            ("ssl", "different", "on", None),
            ("raw.t", "different", "2", "1"),
        ],
    ),
    Example(
        "migration_row_counts",
        {
            "instance_catalogs": rows(
                "instance copy_of relation_list",
                (
                    "old",
                    None,
                    [
                        relation("same"),
                        relation("short", live_rows=8),
                        relation("lost"),
                    ],
                ),
                ("new", "old", [relation("same"), relation("short")]),
            )
        },
        "relation_name source_rows target_rows result",
        [("same", 0, 0, "OK"), ("short", 8, 0, "DIFF"), ("lost", 0, None, "DIFF")],
    ),
    Example(
        "credential_status",
        inventory(
            role_list=rows(
                "role_name can_login hash_prefix valid_until config",
                (
                    "a",
                    True,
                    "md5x",
                    at(),
                    [
                        "search_path=x=y",
                        "lock_timeout=1",
                        "search_path=z",
                        "max_parallel=2",
                    ],
                ),
                ("b", True, "MD5", at(days=30), None),
                ("c", True, None, None, []),
                ("d", False, None, None, []),
            )
        ),
        "role_name hash_type expiry search_path limits",
        [
            ("a", "md5", "soon", "x=y", "lock_timeout=1 | max_parallel=2"),
            ("b", "other", "valid", None, ""),
            ("c", "none", "never", None, ""),
        ],
    ),
    Example(
        "role_tree",
        inventory(
            role_list=rows(
                "role_name member_of",
                ("a", None),
                ("b", ["a", "a", "c"]),
                ("c", ["b"]),
                ("pg_x", []),
                ("d", ["pg_x", "A"]),
            )
        ),
        "chain parent_name depth",
        [("a", None, 0), ("a>b", "a", 1), ("a>b>c", "b", 2)],
    ),
    Example(
        "privilege_matrix",
        inventory(
            grant_list=rows(
                "grantee schema_name privilege",
                *[
                    ("public", "raw", privilege)
                    for privilege in ("UPDATE", "SELECT", "SELECT", None)
                ],
                ("PUBLIC", "marts", "SELECT"),
                ("PUBLIC", "other", "SELECT"),
                ("dbadmin", "raw", "SELECT"),
                relation_name="t",
            )
        ),
        "grantee privilege_list is_public instance_exposed",
        [("public", "SELECT, UPDATE", False, True), ("PUBLIC", "SELECT", True, True)],
    ),
    Example(
        "hardening_access_checks",
        inventory(
            public_acl=["=U/Carl", "ana=UC/x"],
            role_list=rows(
                "role_name is_super conn_limit",
                ("dbadmin", True, 1),
                ("replicator", False, 1),
                can_login=True,
            ),
            relation_list=[
                relation("pedidos", rls_on=True, rls_forced=False, policy_count=3)
            ],
            routine_list=rows(
                "schema_name config", ("raw", None), ("other", None), is_definer=True
            ),
        ),
        "control result",
        results(
            PASS="no_superusers public_create expiry rls_enabled rls_policies",
            WARN="search_path connection_limits rls_forced definer_path",
        ),
    ),
    Example(
        "hardening_setting_checks",
        inventory(
            setting_list=settings(
                ssl="ON",
                ssl_min_protocol_version="TLSv1.2",
                idle_in_transaction_session_timeout="00",
                log_connections=None,
                **{"pgaudit.log": "ddl, write"},
            )
        ),
        "control result",
        results(
            PASS="no_md5 tls_version audit_scope",
            WARN="idle_timeout audit_parameters log_connections",
            FAIL="password_encryption ssl audit_installed",
        ),
    ),
]
