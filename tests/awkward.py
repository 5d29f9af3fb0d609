"""Small, deterministic input tables covering edge cases: nulls, ties, boundary values, duplicates and hot keys.

All data is synthetic, including the card numbers, password hash prefixes and corrupted log lines.
"""

import math
import random
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from fleetlake.sources.schemas import SCHEMAS
from tests.support import add_rows

NAN, INF = math.nan, math.inf
# The test session uses the Madrid time zone, where DST skips from 02:00 to 03:00 later this night.
START = datetime(2025, 3, 29, 23, 0)

TEXTS = (
    None,
    "",
    " ",
    "plain",
    " padded ",
    'a "quote", a comma',
    '""',
    "#hash",
    "ñandú 😀",
    "line\u2028separator",
)
TEXTS += ("tab\there", "two\nlines", "cr\rlf\r\n", "\\N", "\\.", "back\\slash\\", "\\t")
STATUSES = (
    "pendiente",
    "pendiente",
    "cancelado",
    "enviado",
    " Enviado ",
    "PENDIENTE",
    "",
    'ra"ro ñ',
)
INSTANCES = ("db-hot", "db-hot", "db-a", "db-B", "db-ñ")
USERS = (None, "ana", "Ana", "zoe", "ñu", "")
NUMBERS_IN_JSON = (
    "12.5",
    "-3",
    "1e2",
    '"40.25"',
    '"1e2"',
    '" 7"',
    '"n/d"',
    "null",
    "true",
    "[1]",
    '{"v": 2}',
    "26",
    "25",
)
MALFORMED_JSON = (
    None,
    "",
    "[1]",
    "{",
    "null",
    '{"importe": 5, "pm25": 99} trailing',
    "{'region': 'Norte'}",
)


class EdgeCaseGenerator(random.Random):
    """Test data generator. Each public method yields rows for the table of the same name."""

    def _one(self, *values: object):
        return self.choice(values)

    def _money(self) -> Decimal:
        return Decimal(
            self._one("0.00", "10.50", "10.50", "-1.00", "21.00", "99999999.99")
        )

    def _list(
        self, make_element: Callable[[int], object], max_length: int = 4
    ) -> list | None:
        return (
            None
            if self.random() < 0.15
            else [make_element(index) for index in range(self.randint(0, max_length))]
        )

    def _some(self, *values: object) -> list | None:
        return self._list(lambda index: self.choice(values))

    def _with_copies(self, row: dict) -> list[dict]:
        return [row] * self._one(1, 1, 1, 1, 2, 3)

    def _json(self, **choices: tuple) -> str | None:
        if self.random() < 0.15:
            return self.choice(MALFORMED_JSON)
        keys = self.sample(
            sorted(choices), self.randint(len(choices) - 1, len(choices))
        )
        return (
            "{ "
            + " ,".join(f'"{key}" : {self.choice(choices[key])}' for key in keys)
            + "}"
        )

    def metric_samples(self) -> Iterator[dict]:
        gauges = {
            ("pg_up", ""): (0, 0, 1),
            ("up", ""): (0, 1),
            ("pg_replication_lag", ""): (300, 301, 900, 901, 1000),
            ("pg_replication_slots_active", 'slot_name="a"'): (0,),
            ("pg_replication_slots_active", 'slot_name="b"'): (0, 1),
            ("pg_stat_activity_max_tx_duration", 'datname="x",state="active"'): (
                300,
                400,
            ),
            ("pg_stat_activity_max_tx_duration", 'datname="x",substate="active"'): (
                400,
            ),
            ("pg_locks_count", 'granted="false",mode="ExclusiveLock"'): (5, 6),
            ("pg_stat_activity_count", 'state="active"'): (40, 41, 56),
            ("pg_stat_activity_count", 'state="idle"'): (40,),
            ("pg_settings_max_connections", ""): (100, 100, 100, 0),
            ("pg_stat_user_tables_n_dead_tup", 'relname="t"'): (0, 20000, 20000, 30000),
            ("pg_stat_user_tables_n_live_tup", 'relname="t"'): (0, 100, 79999),
            ("pg_stat_user_tables_last_autovacuum", 'relname="t"'): (0,),
            ("pg_stat_database_deadlocks", 'datname="x"'): (0, 1, 6, 12),
        }
        for instance, intervals in {
            "db-hot": (60, 60, 120, 300),
            "db-a": (15, 59.5, 60, 240, 300, 300, 300.001),
        }.items():
            ts, values, counter = START, {}, 0
            for _ in range(150):
                ts += timedelta(seconds=self.choice(intervals))
                counter = self._one(counter, counter + 7, counter + 90, counter + 90, 3)
                for series, choices in gauges.items():
                    if series not in values or self.random() < 0.08:
                        values[series] = self.choice(choices)
                values["pg_stat_database_blks_hit", 'datname="x"'] = counter * 5
                values["pg_stat_database_blks_read", 'datname="x"'] = counter
                values["pg_database_size_bytes", 'datname="x"'] = counter
                started_at = ts - timedelta(seconds=self._one(59.5, 60, 900))
                values["pg_postmaster_start_time_seconds", ""] = (
                    started_at - datetime(1970, 1, 1)
                ).total_seconds()
                for (metric, labels), value in values.items():
                    value = self._one(None, NAN, INF) if self.random() < 0.01 else value
                    yield from self._with_copies(
                        dict(
                            instance=instance,
                            metric=metric,
                            labels=labels,
                            ts=ts,
                            sample_value=value,
                        )
                    )
            for minute in range(-2, 120):
                next_day = START + timedelta(days=1, minutes=minute)
                yield dict(
                    instance=instance,
                    metric="pg_database_size_bytes",
                    labels='datname="x"',
                    ts=next_day,
                    sample_value=50,
                )

    def _time_text(self) -> str:
        if self.random() < 0.1:
            return self._one(
                "2025-02-30 10:00:00",
                "0000-00-00 00:00:00",
                "2025-03-01 24:00:00",
                "2025-3-1 10:00:00",
                "",
            )
        days = self._one(0, 0, 0, 1, 2, -28, -40)
        minutes = self._one(0, 1, 4, 59, 200, 420, 479, 1199, 1200)
        return str(
            START + timedelta(days=days, minutes=minutes, seconds=self._one(0, 0, 30))
        )

    def _server_line(self) -> str:
        if self.random() < 0.35:
            return self._one(
                "\tFROM t2 WHERE a = 'it''s'",
                "\t  AND b = 3.50",
                "\t",
                "",
                "garbage ERROR: x",
                "2025-03-30 cut",
            )
        message = self._one(
            "duration: 12.5 ms  statement: SELECT  1, 'a' ",
            "duration: 7 ms  execute <unnamed>: select 22,\t'b'",
            "duration: 3.25 ms  statement: SELECT 'unclosed",
            "duration: 9.0 ms",
            "AUDIT: SESSION,1,1,READ,SELECT,TABLE,raw.t,x",
            "AUDIT: SESSION,1,1,DDL,DROP,,",
            "AUDIT: SESSION,1,1,READ,SELECT",
            "connection received: host=a ",
            "deadlock detected; ERROR: waiting",
            "replication stopped",
            "",
        )
        identity = self._one(
            "",
            "ana@db ",
            "Ana@d@b ",
            "ñu@ ",
            "[unknown]@[unknown] ",
            "ana@db ",
            "no at ",
        )
        level = self._one(
            "LOG",
            "LOG",
            "LOG",
            "LOG",
            "LOG",
            "ERROR",
            "FATAL",
            "PANIC",
            "WARNING",
            "DEBUG",
            "HINT",
            "log",
        )
        timestamp = self._time_text() + self._one("", "", "", ".250", ".25")
        pid = self._one(7, 42, 42, 999999999, 1234567890)
        return f"{timestamp} UTC [{pid}] {identity}{level}:{self._one('  ', '  ', '  ', ' ', '')}{message}"

    def log_lines(self) -> Iterator[dict]:
        def make_script_line() -> str:
            status = self._one(
                "INICIO",
                "INICIO",
                "FIN",
                "FINAL",
                "PASS",
                "PASS",
                "FAIL",
                "ERROR",
                "pass",
                "note FAIL",
            )
            prefix = f"[{self._time_text()}]{self._one(' ', '  ', ' ', '')}{status}"
            return f"{prefix}{self._one(': ', ' :  ', '', '::')}text "

        def make_failover_line() -> str:
            event = self._one(
                "standby_promote",
                "standby_register",
                "primary_register",
                "repmgrd_start",
                "Other",
                "",
            )
            fields = [
                self._one("1", "", " 2"),
                event,
                self._one("1", "0", " 1"),
                self._time_text(),
                "detail",
                "more",
            ]
            return "|".join(fields[: self.randint(1, 6)])

        def make_ha_line() -> str:
            timestamp = self._time_text() + self._one(",120", ",120", ",12")
            return f"{timestamp} {self._one('INFO', 'CRITICAL', 'INFO:')}  leader"

        line_factories = {
            "server": self._server_line,
            "backup": make_script_line,
            "validate": make_script_line,
            "ha": make_ha_line,
            "failover": make_failover_line,
        }
        for job, make_line in line_factories.items():
            for instance, weight in {"db-hot": 4, "db-a": 1}.items():
                line_no = 9_980
                for _ in range(weight * (300 if job == "server" else 25)):
                    line_no += self._one(*[1] * 30, 2, 2, 10_000, 25_000)
                    row = dict(
                        instance=instance,
                        job=job,
                        file_path=f"/log/{job}",
                        line_no=line_no,
                        line_text=make_line(),
                    )
                    yield from self._with_copies(row)

    def app_events(self) -> Iterator[dict]:
        for event_id in range(500):
            created_at = START + timedelta(
                days=self._one(0, 0, 0, -1, -7),
                minutes=10 * self.randint(0, 40),
                microseconds=self._one(0, 0, 1),
            )
            row = dict(
                event_id=event_id,
                event_type=self._one("lectura", "lectura", "pago", "Pago"),
                severity=self._one("info", "warn", "error", "critical", "ERROR"),
                origin=self._one(
                    "api-1", "api-1", "api", "-x", "a%i", "S1", "S2", "S3", "S4"
                ),
                user_id=self._one(None, 1, 1, 2, 3, 4, 5),
                payload=self._json(
                    latencia_ms=NUMBERS_IN_JSON,
                    pm25=NUMBERS_IN_JSON,
                    temperatura=NUMBERS_IN_JSON,
                ),
                processed=self.random() < 0.6,
                created_at=created_at,
                received_at=created_at
                + timedelta(seconds=self._one(0, 600, 600.001, 36000)),
            )
            yield from self._with_copies(row)

    def app_logs(self) -> Iterator[dict]:
        for log_id in range(400):
            logged_at = START + timedelta(
                days=self._one(0, -1, -2, -3),
                minutes=self._one(0, 210),
                microseconds=self._one(0, 120),
            )
            yield dict(
                log_id=log_id,
                logged_at=self._one(None, *[logged_at] * 9),
                log_level=self._one(
                    "INFO", "INFO", "INFO", "ERROR", " error ", "TRACE", None, "\tINFO"
                ),
                application=self._one(
                    None,
                    None,
                    "COBROS-api",
                    "pre-cobros",
                    "web",
                    "a",
                    "b",
                    "ñ" * 100,
                    "x" * 101,
                ),
                environment=self._one(
                    "production", "production", " Staging", "qa", None
                ),
                message=self.choice(TEXTS),
                http_method=self._one(None, "", "GET"),
                endpoint=self._one(
                    None, "/api/x", "/api/x", "/api/api", "/API", "", "/a%i"
                ),
                response_ms=self._one(
                    None, 0, 5, 5, 17, -3, 70_000, 2_000_000_000, self.randint(0, 300)
                ),
                cache_hit=self._one(None, True, False),
                user_name=self.choice(USERS),
            )

    def log_corrections(self) -> Iterator[dict]:
        fields = (
            None,
            "log_level",
            "Message",
            "message",
            "application",
            "environment",
            "server_name",
            "http_status",
        )
        values = (
            None,
            " \t",
            "\tinfo\r\n",
            "Staging ",
            "ñ" * 100,
            "x" * 101,
            "007",
            "+7",
            "2147483647",
            "2147483648",
            "٣",
        )
        for request_id in range(600):
            row = dict(
                request_id=request_id,
                log_id=self._one(None, 999, 0, 0, *range(8)),
                field_name=self.choice(fields),
                new_value=self.choice(values),
                requested_at=START + timedelta(minutes=self.randrange(3)),
            )
            yield from self._with_copies(row)

    def host_samples(self) -> Iterator[dict]:
        # Possible per-second rates for each counter, and possible values for each gauge.
        counter_rates = {
            ("node_cpu_seconds_total", 'cpu="0",mode="idle"'): (0.125, 0.125, 0.5),
            ("node_cpu_seconds_total", 'cpu="1",mode="idle"'): (0, 0.175),
            ("node_cpu_seconds_total", 'cpu="0",submode="idle"'): (1,),
            ("pg_stat_bgwriter_checkpoints_req_total", ""): (0.0625, 0.25, 0.25),
            ("pg_stat_bgwriter_buffers_alloc_total", ""): (0.5, 2),
            ("pg_stat_database_deadlocks", ""): (8,),
        }
        gauges = {
            (
                f"node_filesystem_{kind}_bytes",
                f'device="{device}",mountpoint="{mount}"',
            ): values
            for kind, values in {
                "avail": (14, 14.9999999, 15),
                "size": (100, 100, 0),
            }.items()
            for device, mount in (("a", "/"), ("b", "/"), ("c", "/var"))
        }
        for instance in ("db-hot", "db-a"):
            ts, values, counters = START, {}, dict.fromkeys(counter_rates, 0.0)
            for _ in range(200):
                interval = self._one(
                    15, 60, 60, 60, 120, 120, 180, 180, 300, self._one(60, 301)
                )
                ts += timedelta(seconds=interval)
                for series, choices in (counter_rates | gauges).items():
                    if series not in values or self.random() < 0.06:
                        values[series] = self.choice(choices)
                    if series in counters:
                        counters[series] = (
                            counters[series] * (self.random() > 0.02)
                            + values[series] * interval
                        )
                    value = (
                        self._one(None, NAN)
                        if self.random() < 0.01
                        else counters.get(series, values[series])
                    )
                    row = dict(
                        instance=instance,
                        metric=series[0],
                        labels=series[1],
                        ts=ts,
                        sample_value=value,
                    )
                    yield from self._with_copies(row)

    def extension_versions(self) -> Iterator[dict]:
        for instance in ("db-hot", "db-a", "gone"):
            for name in "abcdef":
                versions = dict(
                    installed_version=self._one(None, "1.1", "1.10"),
                    default_version=self._one(None, "1.10"),
                )
                yield from self._with_copies(
                    dict(instance=instance, extension_name=name, **versions)
                )

    def statement_stats(self) -> Iterator[dict]:
        query_texts = (
            None,
            "select 1",
            "select 2",
            "select 3",
            "from PG_STAT_STATEMENTS",
            "from pg_stat_activity",
            "pg_wait_sampling",
            "x" * 250 + " pg_stat_statements",
        )
        for snapshot_id in range(400):
            yield dict(
                snapshot_id=snapshot_id,
                instance=self.choice(INSTANCES),
                captured_at=START + timedelta(hours=self._one(0, 1, 3, 3)),
                queryid=self._one(None, *range(12)),
                query_text=self.choice(query_texts),
                calls=self._one(0, 5, 6, 10, 11, 500),
                total_ms=self._one(0, 100, 100, 5000, 80000.5),
                mean_ms=self._one(0, 100, 100.5, 1000, 1000.5),
                max_ms=2000,
                stddev_ms=self._one(0, 100, 2000),
                rows_out=self.randint(0, 9),
                blks_hit=self._one(0, 500, 501, 9900),
                blks_read=self._one(0, 0, 1, 500),
                temp_blks=self._one(0, 100, 101, 4096),
                io_ms=0.5,
                wal_bytes=self._one(None, 0, 1 << 22),
            )

    def session_samples(self) -> Iterator[dict]:
        def make_lock(index: int) -> dict | None:
            lock = dict(
                lock_type=self._one("relation", "relation", "tuple", None),
                relation_name=self._one("t", "t", None),
                lock_mode=self._one("ShareLock", "AccessExclusiveLock", "odd", None),
                is_granted=self._one(True, True, False, None),
            )
            return self._one(None, *[lock] * 6)

        addresses = (
            None,
            "10.1.2.3",
            "010.001.002.003",
            "10.1.2.255",
            "10.1.2.256",
            "::1",
            "10.1.2",
            "10.1.2.3\n",
            "",
        )
        for instance, session_count in {"db-hot": 40, "db-a": 12, "db-lone": 1}.items():
            for captured_at in (
                START + timedelta(minutes=minutes)
                for minutes in (0, 0.25, 59.75, 60, 190)
            ):
                start_times = [
                    None,
                    *[
                        captured_at - timedelta(seconds=age)
                        for age in (-1, 4.5, 5, 30, 31, 300, 301)
                    ],
                    START - timedelta(hours=1),
                ]
                for pid in range(session_count):
                    yield dict(
                        instance=instance,
                        captured_at=captured_at,
                        pid=pid,
                        user_name=self.choice(USERS),
                        db_name=self._one(None, "shop"),
                        client_addr=self.choice(addresses),
                        state=self._one(
                            None, "", "active", "active", "idle", "idle in transaction"
                        ),
                        wait_type=self._one(None, "Lock", "Lock", "IO", "CPU", "lock"),
                        wait_event=self._one(None, "-", *"abcdefg"),
                        ticks=0 if session_count == 1 else self._one(0, 10, 10, 50),
                        queryid=self._one(None, *range(6)),
                        query_text=self._one(None, "autovacuum: t", "ñ" * 300),
                        backend_start=self.choice(start_times),
                        xact_start=self.choice(start_times),
                        query_start=self.choice(start_times),
                        blocked_by=self._some(
                            pid - 1,
                            pid - 1,
                            pid - 1,
                            pid - 2,
                            pid + 1,
                            None,
                            999,
                            self._one(pid, 999),
                        ),
                        lock_list=self._list(make_lock),
                    )

    def _relation(self, index: int) -> dict:
        vacuum_times = (
            None,
            START - timedelta(hours=24),
            START - timedelta(hours=25),
            START,
        )
        return dict(
            schema_name="raw" if index < 3 else "marts",
            relation_name="pedidos" if index == 0 else f"t{index}",
            live_rows=self._one(0, 8005, 8006),
            dead_rows=self._one(0, 100, 1995),
            last_vacuum=self.choice(vacuum_times),
            last_autovacuum=self.choice(vacuum_times),
            data_bytes=self._one(
                0, 1023, 1024, 1280, 1048575, 3 << 40, 1 << 60 if index == 0 else 7
            ),
            seq_scans=self._one(0, 9),
            blks_hit=self._one(0, 7),
            blks_read=self._one(0, 3),
            rls_on=self._one(True, False),
            rls_forced=self._one(True, False),
            policy_count=self._one(2, 3),
            column_list=self._list(
                lambda i: dict(
                    column_name=f"c{i}",
                    data_type=self._one(None, "int", "int"),
                    is_nullable=self._one(True, False),
                )
            ),
            index_list=self._list(
                lambda i: dict(
                    index_name=f"{self._one('i', 'I')}{i}",
                    key_columns=self._one(
                        None, [], ["a"], ["a"], ["a", "b"], ["b", "a"]
                    ),
                    index_bytes=self._one(0, 0, 8192),
                    scans=self._one(0, 4),
                )
            ),
        )

    def _role(self, index: int) -> dict:
        names = (
            "dbadmin",
            "replicator",
            "pg_monitor",
            "pgx",
            "staff",
            "team",
            "ana",
            "zoe",
        )
        return dict(
            role_name=names[index],
            can_login=self.random() < 0.8,
            is_super=self.random() < 0.2,
            conn_limit=self._one(-1, 0, 5, 5),
            valid_until=self._one(
                None, START, START - timedelta(seconds=1), START + timedelta(days=30)
            ),
            hash_prefix=self._one(
                None, "md5abc", "SCRAM-SHA-256", "SCRAM-SHA-256", "MD5"
            ),
            config=self._some(
                "search_path=a=b",
                "search_path=",
                "x.search_path=c",
                "lock_timeout=1",
                "max_parallel=2",
            ),
            member_of=self._some(*names, "gone"),
        )

    def instance_catalogs(self) -> Iterator[dict]:
        lsns = (
            None,
            "0/0",
            "a/FfFfFfFf",
            "FFFFFFF/1",
            "10000000/1",
            "1/2/3",
            "x/1",
            "1/1\n",
        )
        setting_choices = {
            "password_encryption": ("scram-sha-256", "md5"),
            "ssl": ("on", "ON"),
            "ssl_min_protocol_version": ("TLSv1.2", "TLSv1.1"),
            "idle_in_transaction_session_timeout": ("000", "0100", "5min", "9" * 30),
            "pgaudit.log": ("ddl, write", "write"),
            "pgaudit.log_parameter": ("on", "off"),
            "log_connections": ("on",),
            "max_connections": ("8", "8", "24", "0", "-5", "1e2"),
            "autovacuum_max_workers": ("3", "50", " 3"),
        }

        def make_job_run(index: int) -> dict:
            timestamps = (None, START, START + timedelta(seconds=1.5))
            return dict(
                run_no=9 - index,
                started_at=self.choice(timestamps),
                ended_at=self.choice(timestamps),
                status=self._one(None, "failed", "ok"),
            )

        def make_replica(index: int) -> dict:
            lsn_fields = {
                f"{stage}_lsn": self.choice(lsns)
                for stage in ("sent", "write", "flush", "replay")
            }
            return dict(
                replica_name=f"r{index}",
                state=self._one(None, "streaming", "streaming"),
                replay_lag_s=self._one(None, 4.9, 5, 30),
                **lsn_fields,
            )

        def make_grant(index: int) -> dict:
            return dict(
                grantee=self._one(
                    None, "PUBLIC", "public", "dbadmin", "ana", "ana", "ana"
                ),
                schema_name=self._one(None, "raw", "raw", "marts", "other"),
                relation_name=self._one(None, "t", "t", "t"),
                privilege=self._one(None, "SELECT", "INSERT", "delete"),
            )

        def make_routine(index: int) -> dict:
            config = self._some("search_path=raw", "x search_path=")
            return dict(
                schema_name=self._one("raw", "other"),
                routine_name=f"f{index}",
                is_definer=self._one(True, False),
                config=config,
            )

        names = ["db-hot", "db-a", *[f"db-{number}" for number in range(38)]]
        for name in names:
            settings = [
                dict(setting_name=key, setting=self._one(None, *values, *values))
                for key, values in setting_choices.items()
                if self.random() < 0.9
            ]
            yield dict(
                instance=name,
                captured_at=START,
                copy_of=self._one(None, "gone", name, "db-hot", self.choice(names)),
                xid_age=self._one(
                    5, 1_000_000_000, 1_500_000_000, 1_600_000_000, 1_900_000_000
                ),
                archive_failures=self._one(0, 2),
                wal_lsn=self.choice(lsns),
                setting_list=(
                    settings
                    if name in INSTANCES
                    else self._one(None, [], *[settings] * 8)
                ),
                extension_list=self._some("pgaudit", "vector"),
                public_acl=self._some(
                    "=U/dbadmin", "=UC/dbadmin", "=U/Carla", "ana=UC/dbadmin"
                ),
                role_list=self._list(self._role, 8),
                grant_list=self._list(make_grant, 12),
                relation_list=self._list(self._relation, self._one(4, 4, 24)),
                routine_list=self._list(make_routine),
                job_list=self._list(
                    lambda index: dict(
                        job_name=f"j{index}",
                        is_active=index > 0,
                        runs=self._list(make_job_run),
                    )
                ),
                replica_list=self._list(make_replica),
                slot_list=self._list(
                    lambda index: dict(
                        slot_name=f"r{index}",
                        is_active=index != 1,
                        restart_lsn=self.choice(lsns),
                    )
                ),
            )

    def shop_orders(self) -> Iterator[dict]:
        def make_order_line(index: int) -> dict | None:
            return self._one(
                None,
                *[
                    dict(
                        sku="a",
                        quantity=self._one(None, 1, 2),
                        unit_price=self._one(None, self._money()),
                    )
                ]
                * 5,
            )

        for order_id in range(1, 131):
            age = timedelta(
                days=self._one(0, 88, 89, 90, 91, 365, 366, 500),
                microseconds=self._one(0, 0, 0, 500_000, 1),
            )
            yield dict(
                order_id=order_id,
                order_no=f"N{order_id}",
                customer_id=self._one(1, 1, 2, 3, -4),
                status=self.choice(STATUSES),
                payment_method="card",
                total=self._money(),
                discount=Decimal(self._one("0.00", "0.01")),
                tax=Decimal("0.00"),
                payment=self._json(
                    pasarela=('"uno"', '"Uno"', "null", '"null"', "7"),
                    moneda=('"EUR"', '"EUR"', '""'),
                    importe=NUMBERS_IN_JSON,
                    tarjeta=('"0000111122223333"', '"12"', '""', "123456", "null"),
                    region=('"Norte"', '"Este"', '"Sur"', '"norte"', "5", '["Sur"]'),
                ),
                ship_address=self._json(
                    ciudad=('"Le\\u00f3n"', "null"), cp=('"01001"', "28001")
                ),
                notes=self.choice(TEXTS),
                active_flag=self._one(0, 1, 2, -1),
                created_at=START + timedelta(minutes=210) - age,
                updated_text=self._time_text() + self._one("", "", "", " ", ".5", "\n"),
                order_lines=self._list(make_order_line),
            )

    def order_changes(self) -> Iterator[dict]:
        truncates = {
            5: ("shop_orders", 20),
            6: ("draft_orders", 10),
            7: ("draft_orders", 40),
        }
        for change_id in range(500):
            table, hours = truncates.get(change_id) or (
                self._one(*["shop_orders"] * 3, "draft_orders"),
                self._one(0, 1, 3, 10, 20, 25, 40, 49),
            )
            commit_ts = START + timedelta(
                hours=hours, seconds=self._one(0, 0, 0.0005, 1, 599, 600, 1200, 3599)
            )
            row_images = {
                f"{prefix}_{column}": value
                for prefix in ("old", "new")
                for column, value in dict(
                    customer_id=self._one(None, 1, 1, 1, 2),
                    status=self._one(None, *STATUSES, *["enviado"] * 9),
                    total=self._one(None, self._money(), Decimal("10.50")),
                ).items()
            }
            row = dict(
                change_id=change_id,
                node=self._one("n1", "n1", "n2", "n2", "n3", "n3", "N9"),
                target_table=table,
                op=(
                    "T"
                    if change_id in truncates
                    else self._one("I", "U", "U", "U", "D", "u")
                ),
                order_id=self._one(
                    None, 1, 1, 1, 1, 2, 200, 201, *[self.randint(1, 140)] * 4
                ),
                commit_ts=commit_ts,
                replicated_at=self._one(
                    None,
                    *[
                        commit_ts + timedelta(seconds=lag)
                        for lag in (-5, 0, 1, 1, 90_000)
                    ],
                ),
                actor_id=self._one(None, 1, 1, 2),
                **row_images,
            )
            yield from self._with_copies(row)

    def _vertex(self) -> dict:
        """Return a grid point with exactly representable float coordinates, so that many shapes touch exactly."""
        return dict(
            lon=-3.75 + self.randint(0, 12) / 64, lat=40.375 + self.randint(0, 12) / 64
        )

    def _shape(self, layer: str) -> list[dict] | None:
        first, second = self._vertex(), self._vertex()
        if self.random() < 0.12:
            invalid_point = dict(lon=self._one(None, NAN, 181), lat=40)
            return self._one(
                None,
                [],
                [None],
                [invalid_point],
                [first, second, second, second],
                [first, second, first],
                [first],
            )
        if layer in ("route", "road"):
            return [
                first,
                *[self._vertex() for _ in range(self._one(0, 0, 2))],
                dict(second, lon=second["lon"] + 2**-20),
            ]
        if layer != "zone":
            return [
                self._one(
                    *[first] * 12,
                    dict(lon=5, lat=40),
                    dict(lon=179.99, lat=-89),
                    dict(lon=-180, lat=0),
                )
            ]
        x, y, side = (
            first["lon"],
            first["lat"],
            self._one(1 / 64, 1 / 64, 1 / 32, 2**-12, 8),
        )
        x += self._one(0, 0, 0, 1)
        square = [
            dict(lon=x + dx * side, lat=y + dy * side)
            for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1))
        ]
        ring = self._one(
            square, square[::-1], [self._vertex() for _ in range(self.randint(3, 6))]
        )
        return [*ring, ring[0]]

    def geo_features(self) -> Iterator[dict]:
        for feature_id in range(420):
            layer = self._one(
                *["poi"] * 6,
                *["road"] * 8,
                *["zone"] * 3,
                "route",
                "hospital",
                "sensor",
                "POI",
            )
            yield dict(
                feature_id=feature_id,
                layer=layer,
                code=self._one(None, "S1", "S2", "S3", "api-1"),
                feature_name=self.choice(TEXTS) or "",
                category=(
                    self._one("barrio", "barrio", None)
                    if layer == "zone"
                    else self._one(*["restaurante"] * 6, None, *"abcde")
                ),
                city=self._one(None, None, *"ABCDEñ"),
                rating=self._one(None, None, 0, 3.5, 5, 5, 5.1, NAN),
                population=self._one(None, 10, 10, 20),
                care_level=self._one(None, 1, 1, 2, 2, 3, 4),
                is_active=self._one(None, True, True, True, False),
                cost_min=self._one(None, 0, 0, 1, 1, 2.5, -1, NAN),
                reverse_cost_min=self._one(None, 0, 1, 1, 2.5, INF),
                shape=self._shape(layer),
            )

    def gps_traces(self) -> Iterator[dict]:
        coordinates = (
            (-3.72, 40.42),
            (-3.7, 40.42),
            (-3.7, 40.43),
            (0, 0),
            (180, 0),
            (176.3, -40.42),
            (None, 1),
            (NAN, 1),
            (1, 91),
        )
        for trace_id in range(400):
            lon, lat = self._one(
                self.choice(coordinates), tuple(self._vertex().values())
            )
            yield dict(
                trace_id=trace_id,
                vehicle_id=self._one(None, 1, 1, 1, *[self.randint(2, 40)] * 5),
                ts=START
                + timedelta(
                    days=self._one(0, 0, -7, -9),
                    minutes=self._one(0, 1, 59, 60, 61, 210, 600),
                ),
                lon=lon,
                lat=lat,
                speed_kmh=self._one(None, NAN, INF, 0, 50.5),
            )

    def vector_records(self) -> Iterator[dict]:
        centroids = [[self.gauss(0, 1) for _ in range(384)] for _ in range(6)]

        def make_embedding() -> list | None:
            centroid = self.choice(centroids)
            scale = self._one(1, 1, 1, 0.5, 40, -1)
            noise = self._one(0, 0, 1e-5, 0.2, 0.6, 1)
            valid_vector = [
                scale * (value + self.gauss(0, noise)) for value in centroid
            ]
            return self._one(
                *[valid_vector] * 30,
                None,
                [],
                [0.0] * 384,
                valid_vector[:128],
                [None, *valid_vector[1:]],
                [NAN, *valid_vector[1:]],
                [-INF, *valid_vector[1:]],
            )

        bodies = (
            None,
            "",
            " \n ",
            "Índice 2.5 listo. ¿Otra?\n\nSí!  sí! fin",
            "a.b. \t. c\fd e.",
            "ÍNDICE, vector_2 y ½",
            "vector vector ",
        )
        for record_id in range(260):
            kind = self._one(
                *["document"] * 8,
                *["product"] * 4,
                "chunk",
                "faq",
                "search",
                "profile",
                "revision",
            )
            yield dict(
                record_id=record_id,
                kind=kind,
                code=f"c{self.randint(0, 25)}",
                title=self._one(
                    "índice vector", "Vector VECTOR 2 nada", "?!", "", "100%s"
                ),
                body=self.choice(bodies),
                category=self._one(None, "a", "a", "A", "ñ"),
                price=self._one(
                    None, Decimal("400.00"), Decimal("400.01"), Decimal("5.00")
                ),
                model_name=self._one(None, "m1", "m2" if kind == "document" else "m1"),
                seen_codes=self._some(None, "c1", "c1", "c2", "c3", "gone"),
                created_at=self._one(None, START, START + timedelta(days=1)),
                embedding=make_embedding(),
            )

    def customer(self) -> Iterator[dict]:
        for key in range(12):
            yield dict(
                c_custkey=key,
                c_name=self._one(None, "Ana", f"c{key}"),
                c_nationkey=self._one(None, 1, 1, 2, 9),
                c_mktsegment=self._one(None, "A", "a"),
            )

    def nation(self) -> Iterator[dict]:
        return (dict(n_nationkey=key, n_name=f"NATION_{key}") for key in (1, 1, 2))

    def part(self) -> Iterator[dict]:
        for key in range(14):
            yield dict(
                p_partkey=key,
                p_name="bolt",
                p_type=self._one(None, "X", "x"),
                p_retailprice=self._one(None, NAN, INF, -1, 50, 50.01),
            )

    def orders(self) -> Iterator[dict]:
        for key in range(120):
            yield dict(
                o_orderkey=key,
                o_custkey=self._one(None, 99, *range(12)),
                o_orderstatus=self._one(None, "P", "P", "P", "p", "O"),
                o_totalprice=self._one(None, NAN, INF, 1.005, -1.005, 0.125, 10),
                o_orderdate=self._one(
                    None,
                    START,
                    START - timedelta(days=30),
                    START - timedelta(days=30, seconds=1),
                ),
            )

    def lineitem(self) -> Iterator[dict]:
        for _ in range(200):
            row = dict(
                l_orderkey=self._one(1, self.randint(0, 130), self.randint(0, 130)),
                l_partkey=self._one(None, *range(16)),
                l_linenumber=self._one(None, 1, 2, 3),
                l_quantity=self._one(None, NAN, INF, 0, 1, 2),
                l_extendedprice=self._one(None, NAN, 2.5),
            )
            yield from self._with_copies(row)


def generate_edge_case_rows(table_name: str, seed: int = 0) -> list[dict]:
    """Generate the rows for one table, in random order."""
    generator = EdgeCaseGenerator(f"{table_name}-{seed}")
    rows = list(getattr(generator, table_name)())
    generator.shuffle(rows)
    return rows


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, generate_edge_case_rows(table_name, seed))
    return str(data_dir)
