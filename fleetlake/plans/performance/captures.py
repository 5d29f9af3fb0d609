"""Helpers for captured sessions and statements. A *capture* is a snapshot of one instance at one `captured_at`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName
from fleetlake.functions.text import contains_ignore_case
from fleetlake.functions.times import seconds_between
from fleetlake.operators.ranking import latest_rows_per_key
from fleetlake.sources.tables import read_table

CAPTURE_KEY = ["instance", "captured_at"]
IS_BUSY = "state != 'idle'"
WAITS_FOR_LOCK = "wait_type = 'Lock'"
LONG_QUERY_SECONDS = 300


def read_latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sessions from each instance's latest capture."""
    return latest_rows_per_key(
        read_table(spark, data_dir, "session_samples"), *CAPTURE_KEY
    )


def read_latest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statement statistics from each instance's latest capture."""
    return latest_rows_per_key(
        read_table(spark, data_dir, "statement_stats"), *CAPTURE_KEY
    )


def is_workload() -> Column:
    """Return a predicate that is false for monitoring queries and null when the query text is hidden."""
    return ~contains_ignore_case("query_text", "pg_stat_statements")


def query_age() -> Column:
    """Return the elapsed seconds of a session's query at capture time."""
    return seconds_between("query_start", "captured_at")


def is_long_running(min_seconds: float = LONG_QUERY_SECONDS) -> Column:
    return (F.col("state") == "active") & (query_age() > min_seconds)


def with_blockers(
    waiting_sessions: DataFrame, sessions: DataFrame, *blocker_columns: ColumnOrName
) -> DataFrame:
    """Inner join waiting sessions to their blockers in the same capture, one row per session and `blocking_pid`."""
    exploded = waiting_sessions.withColumn(
        "blocking_pid", F.explode(F.array_distinct("blocked_by"))
    )
    blockers = sessions.select(
        *CAPTURE_KEY, F.col("pid").alias("blocking_pid"), *blocker_columns
    )
    return exploded.join(blockers, [*CAPTURE_KEY, "blocking_pid"])


def explode_session_locks(sessions: DataFrame) -> DataFrame:
    """Return one row per lock that a session holds or waits for, keeping the session's columns."""
    return (
        sessions.select("*", F.explode("lock_list").alias("lock"))
        .filter("lock IS NOT NULL")
        .select("*", "lock.*")
    )
