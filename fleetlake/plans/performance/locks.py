"""Reports on lock contention and blocked sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import map_value
from fleetlake.functions.text import join_distinct_names
from fleetlake.operators.paths import walk_paths
from fleetlake.plans.performance.captures import (
    CAPTURE_KEY,
    WAITS_FOR_LOCK,
    read_latest_sessions,
    explode_session_locks,
    query_age,
    with_blockers,
)
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize

# Table lock modes, ordered from weakest to strongest.
LOCK_MODES = (
    "AccessShareLock",
    "RowShareLock",
    "RowExclusiveLock",
    "ShareUpdateExclusiveLock",
    "ShareLock",
    "ShareRowExclusiveLock",
    "ExclusiveLock",
    "AccessExclusiveLock",
)


@job
def blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocked and blocking session pairs in every capture, with wait times.

    Also registers the result as the `blocking_pairs` temp view.
    """
    sessions = read_table(spark, data_dir, "session_samples")
    blocker = F.struct("user_name", "state", "query_text").alias("blocker")
    pairs = with_blockers(sessions.filter(WAITS_FOR_LOCK), sessions, blocker).select(
        *CAPTURE_KEY,
        F.col("pid").alias("blocked_pid"),
        "blocking_pid",
        F.col("user_name").alias("blocked_user"),
        F.col("blocker.user_name").alias("blocking_user"),
        F.col("blocker.state").alias("blocking_state"),
        F.col("blocker.query_text").alias("blocking_query"),
        query_age().alias("wait_s"),
    )
    pairs.createOrReplaceTempView("blocking_pairs")
    return pairs


@job
def blocking_tree(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Traverse each capture's blocking chains from their root blockers (sessions that block but are not blocked)."""
    sessions = read_table(spark, data_dir, "session_samples")
    edges = materialize(
        with_blockers(
            sessions, sessions, F.col("user_name").alias("parent_user")
        ).selectExpr(
            *CAPTURE_KEY,
            "pid AS node",
            "user_name",
            "blocking_pid AS parent",
            "parent_user",
        )
    )
    blockers = edges.selectExpr(
        *CAPTURE_KEY, "parent AS node", "parent_user AS user_name"
    ).distinct()
    roots = blockers.join(edges, [*CAPTURE_KEY, "node"], "left_anti")
    return walk_paths(roots, edges, CAPTURE_KEY, max_depth).selectExpr(
        *CAPTURE_KEY,
        "array_join(cast(path AS array<string>), '>') AS chain",
        "path[0] AS root_pid",
        "node AS pid",
        "depth",
        "user_name",
    )


@job
def lock_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each instance's current locks by object and mode, ranking mode strength from 1 to 8."""
    object_name = F.expr(
        "coalesce(relation_name || if(lock_type = 'tuple', ':fila', ''), lock_type) AS object_name"
    )
    strength = map_value(
        "lock_mode", {mode: rank for rank, mode in enumerate(LOCK_MODES, start=1)}
    )
    return (
        explode_session_locks(read_latest_sessions(spark, data_dir))
        .groupBy("instance", object_name, "lock_mode")
        .agg(
            strength.alias("strength"),
            F.count("*").alias("lock_count"),
            F.count_if(~F.col("is_granted")).alias("waiting"),
            F.max(query_age()).alias("max_age_s"),
        )
    )


@job
def contended_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables with a waiting lock or more than two locks of one mode in a capture, and the users involved."""
    return (
        explode_session_locks(read_table(spark, data_dir, "session_samples"))
        .filter("lock_type = 'relation' AND relation_name IS NOT NULL")
        .groupBy(*CAPTURE_KEY, "relation_name", "lock_mode")
        .agg(
            F.count("*").alias("lock_count"),
            F.count_if(~F.col("is_granted")).alias("waiting"),
            F.count_if("is_granted").alias("held"),
            join_distinct_names("user_name").alias("user_names"),
        )
        .filter("waiting > 0 OR lock_count > 2")
    )
