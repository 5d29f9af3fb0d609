"""Spark session setup for the CLI and the tests. Jobs can also run in any user-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.tables import literal_table

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries run in cloned sessions; disabling isolation lets them share Spark's codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("fleetlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session on the same cluster with config overrides and its own temp views. The original is unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **(settings or {})}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame built in a cloned session to the original session, so that it runs with that config."""
    return literal_table(spark, [], rows.schema).limit(0).union(rows)


@contextmanager
def small_arrow_batches(
    spark: SparkSession, rows: int, size: int = 2 << 20
) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to `rows` rows or `size` bytes. Stricter limits are preserved.

    The session config is modified in place and restored, because each cloned session may start its own Python workers.
    """
    original_max_rows = int(spark.conf.get(ARROW_BATCH_SETTING))
    original_max_bytes = (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    )
    limits = (ARROW_BATCH_SETTING, original_max_rows, rows), (
        ARROW_BYTES_SETTING,
        original_max_bytes,
        size,
    )
    with ExitStack() as stack:
        for name, original_limit, requested_limit in limits:
            if not 0 < original_limit <= requested_limit:
                stack.callback(spark.conf.set, name, original_limit)
                spark.conf.set(name, requested_limit)
        yield
