"""Test cases for server log, application log and event jobs."""

from tests.examples import Example, at, rows


def log_file(job: str, *lines: str) -> dict[str, list[dict]]:
    """Build a single-file `log_lines` table, with lines numbered from 1 and repeated to simulate duplicate delivery."""
    return {
        "log_lines": 2
        * rows(
            "line_no line_text",
            *enumerate(lines, start=1),
            instance="db",
            job=job,
            file_path="f",
        )
    }


AUDIT = log_file(
    "server",
    "2025-03-28 23:00:00 UTC [1] ana@x LOG:  AUDIT: SESSION,1,1,READ,SELECT,TABLE,t",
    "2025-03-29 23:00:00 UTC [1] Zoe@x LOG:  AUDIT: SESSION,1,1,READ,SELECT,TABLE,t",
    "2025-03-29 22:59:59 UTC [1] LOG:  AUDIT: SESSION,1,1,WRITE,UPDATE,,",
    "2025-03-30 23:00:00 UTC [1] eva@x LOG:  AUDIT: SESSION,1,1,READ,SELECT,six fields",
)
EVENTS = {
    "app_events": rows(
        "event_id origin severity processed created_at payload",
        *[(3, "api-eu", "error", False, at(-60), '{"latencia_ms": 10}')] * 2,
        (2, "api-eu", "error", False, at(-60), '{"latencia_ms": "20.0"}'),
        (4, "api-eu", "error", True, at(-61), '{"x": {"latencia_ms": 1}}'),
        (5, "web", "Error", True, at(), None),
        event_type="call",
    ),
    "app_logs": rows(
        "endpoint response_ms",
        ("/api/api", 1),
        ("/api", 3),
        ("/api", None),
        ("/WEB", 5),
        (None, 5),
    ),
}
AIR_QUALITY = {
    "geo_features": rows(
        "feature_id code shape",
        (1, "s1", []),
        (2, "s1", [{"lon": 0.125, "lat": -0.125}]),
        (3, "s1", [{"lon": 9, "lat": 9}]),
        (4, "s2", [{"lon": 0.13, "lat": -0.12}]),
        layer="sensor",
    ),
    "app_events": rows(
        "event_id origin created_at payload",
        (1, "s1", at(days=-1), '{"pm25": 26}'),
        (2, "s1", at(days=-1, seconds=-1), '{"pm25": 900}'),
        (3, "s1", at(), '{"pm25": "n/d", "temperatura": 7}'),
        (4, "s2", at(), '{"pm25": 25}'),
        (5, "nobody", at(), '{"pm25": 99}'),
        event_type="lectura",
    ),
}

EXAMPLES = [
    Example(
        "audit_access_by_hour",
        AUDIT,
        "hour_of_day operations user_names",
        [(22, 1, ""), (23, 2, "Zoe, ana")],
    ),
    Example(
        "audit_activity_by_user",
        AUDIT,
        "user_name operation operations last_at",
        [("Zoe", "SELECT", 1, at()), (None, "UPDATE", 1, at(seconds=-1))],
    ),
    Example(
        "backup_validation_runs",
        log_file(
            "validate",
            *[
                "[t] FAIL early",
                "[t] INICIO",
                "[t]  PASS: no FAIL",
                "[] FAIL",
                "[t] FIN",
            ],
            *["[t] INICIO", "[t] FAIL", "[t] INICIO", "FIN"],
        ),
        "start_line_no passed failed verdict",
        [(2, 1, 0, "valid"), (6, 0, 1, "failed"), (8, 0, 0, "unfinished")],
    ),
    Example(
        "failover_event_log",
        log_file(
            "failover",
            "2|standby_promote|1|2025-03-29 23:00:00|a|b",
            "|Repmgrd_start| 1|2025-02-30 00:00:00",
            "",
        ),
        "line_no node event event_class status event_at detail",
        [
            (1, "2", "standby_promote", "FAILOVER", "OK", at(), "a|b"),
            (2, "?", "Repmgrd_start", "INFO", "FAIL", None, "sin detalle"),
            (3, "?", "unknown", "INFO", "FAIL", None, "sin detalle"),
        ],
    ),
    Example(
        "operations_log_ingest",
        log_file(
            "validate",
            "[2025-03-29 23:00:00]  PASS : ok: 1",
            "[2025-03-29 23:00:00] FIN",
            "[2025-02-30 00:00:00] PASS",
        ),
        "line_no parsed logged_at status message",
        [
            (1, True, at(), "PASS", "ok: 1"),
            (2, False, None, None, "[2025-03-29 23:00:00] FIN"),
            (3, False, None, None, "[2025-02-30 00:00:00] PASS"),
        ],
    ),
    Example(
        "server_log_records",
        log_file(
            "server", "stray", "", "0000-99-99 a", *["\tb"] * 10_001, "2025-01-01"
        ),
        "first_line_no last_line_no line_count record_text",
        [
            (1, 2, 2, "stray\n"),
            (3, 10_004, 10_002, "0000-99-99 a" + "\n\tb" * 10_001),
            (10_005, 10_005, 1, "2025-01-01"),
        ],
    ),
    Example(
        "server_log_hourly_report",
        log_file(
            "server",
            "2025-03-29 22:59:59.999 UTC [1] PANIC:  not a connection received",
            "2025-03-29 23:00:00 UTC [1] ana@x LOG:  duration: 1.5 ms",
            "2025-03-29 23:59:00 UTC [1] ana@x WARNING:  connection received: ERROR",
            "\tERROR: continued",
        ),
        "hour_start user_name entries errors warnings connections timed total_ms",
        [(at(-60), None, 1, 1, 0, 0, 0, None), (at(), "ana", 2, 0, 1, 1, 1, 1.5)],
    ),
    Example(
        "log_rate_alerts_stream",
        log_file(
            "server",
            "2025-03-29 23:00:00 UTC [1] FATAL:  Deadlock detected",
            "2025-03-29 23:00:00.001 UTC [1] ERROR:  deadlock detected",
        ),
        "eval_at error_rate deadlocks severity",
        [
            (at(), 0.0, 0, "critical"),
            *[(at(minute), 1 / 300, 1, "critical") for minute in range(1, 5)],
            (at(5), 1 / 300, 1, "warning"),
        ],
    ),
    Example(
        "app_log_stats",
        {
            "app_logs": rows(
                "application response_ms",
                *[(name, None) for name in (None, *"abcde")],
                ("f", 1),
                ("f", 4),
            )
        },
        "dimension member records pct avg_ms",
        [
            *[
                (*group, 8, 100.0, 2.5)
                for group in [("all", "all"), ("level", None), ("environment", None)]
            ],
            ("application", "f", 2, 25.0, 2.5),
            *[("application", name, 1, 12.5, None) for name in "abcd"],
        ],
    ),
    Example(
        "endpoint_latency",
        {
            "app_logs": rows(
                "response_ms cache_hit",
                (10, True),
                (10, None),
                (20, False),
                (120, None),
                (None, True),
                endpoint="/",
            )
        },
        "requests avg_ms p50_ms p95_ms p99_ms cache_hit_pct",
        [(4, 40.0, 15.0, 105.0, 117.0, 25.0)],
    ),
    Example(
        "error_rate_by_origin",
        EVENTS,
        "origin events errors error_pct last_error_at hour_events hour_error_pct",
        [("api-eu", 3, 3, 100.0, at(-60), 0, None), ("web", 1, 0, 0.0, None, 1, 0.0)],
    ),
    Example(
        "event_backlog",
        EVENTS,
        "origin pending oldest_event_id age_minutes",
        [("api-eu", 2, 2, 60.0)],
    ),
    Example(
        "event_summary",
        EVENTS,
        "severity events pending avg_latency_ms severity_pct",
        [("error", 3, 2, 15.0, 75.0), ("Error", 1, 0, None, 25.0)],
    ),
    Example(
        "origin_endpoint_match",
        EVENTS,
        "origin pairs endpoint_avg_ms payload_avg_ms",
        [("api-eu", 6, 2.0, 15.0)],
    ),
    Example(
        "air_heat_grid",
        AIR_QUALITY,
        "cell_x cell_y readings sensors avg_pm25",
        [(13, -12, 3, 2, 25.5)],
    ),
    Example(
        "polluted_sensors",
        AIR_QUALITY,
        "code lon readings avg_pm25 avg_temperature",
        [("s1", 0.125, 2, 26.0, 7.0)],
    ),
]
