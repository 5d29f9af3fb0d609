"""Reports and searches over database server logs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import all_matching_labels, fill_null, make_struct
from fleetlake.functions.text import statement_shape
from fleetlake.functions.times import DAY, HOUR, floor_time, utc_now
from fleetlake.operators.joins import spread_unless_small
from fleetlake.operators.ranking import newest
from fleetlake.plans.logs.parsing import (
    ERROR_LEVELS,
    FILE_KEYS,
    LINE_KEYS,
    file_line_sequence,
    read_log_lines,
    mark_successors,
    parse_server_lines,
    read_server_entries,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.timed import Span
from fleetlake.sources.workspace import materialize, output_folder

_DURATION_PATTERN = r"^duration: (\d+(?:\.\d+)?) ms"
_TIMED_STATEMENT_PATTERN = (
    rf"(?s){_DURATION_PATTERN}  (?:statement|execute [^:]*): (.*)"
)


@dataclass(frozen=True)
class LogSearch:
    """Matches the entries that have one of `levels`, if any are given, and contain all of `substrings`."""

    levels: Sequence[str] = ()
    substrings: Sequence[str] = ()

    def matches(self) -> Column:
        condition = (
            F.col("log_level").isin(*self.levels) if self.levels else F.lit(True)
        )
        for substring in self.substrings:
            condition &= F.col("line_text").contains(substring)
        return condition


SAVED_SEARCHES: Mapping[str, LogSearch] = {
    "errors": LogSearch(levels=ERROR_LEVELS),
    "lock_waits": LogSearch(substrings=["lock", "wait"]),
    "slow": LogSearch(substrings=["duration:"]),
    "connections": LogSearch(substrings=["connection received"]),
    "deadlocks": LogSearch(substrings=["deadlock detected"]),
    "replication": LogSearch(substrings=["replication"]),
}


def _concat_in_line_order(text_col: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", text_col)))[text_col], separator
    )


def _record_start() -> Column:
    """Return `line_no` if the line starts a record, otherwise null."""
    return F.when(F.col("line_text").rlike(r"^\d{4}-\d\d-\d\d"), F.col("line_no"))


def _assemble_within_chunks(lines: DataFrame) -> DataFrame:
    """Assemble records contained in a single chunk. `lines` must already have `start_line_no` and `chunk`."""
    distinct_lines = F.sort_array(F.collect_set(F.struct("line_no", "line_text")))
    return (
        lines.groupBy(*FILE_KEYS, "chunk", "start_line_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.size(distinct_lines).cast("bigint").alias("line_count"),
            F.array_join(distinct_lines["line_text"], "\n").alias("record_text"),
        )
        .drop("chunk", "start_line_no")
    )


def _assemble_across_chunks(lines: DataFrame) -> DataFrame:
    """Assemble records of any length. Concatenates per chunk first, so a single task only merges partial results."""
    return (
        file_line_sequence()
        .latest(lines.distinct(), _record_start(), "start_line_no")
        .groupBy(*FILE_KEYS, "start_line_no", file_line_sequence().chunk)
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("line_count"),
            _concat_in_line_order("line_text", "\n").alias("chunk_text"),
        )
        .groupBy(*FILE_KEYS, "start_line_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("last_line_no").alias("last_line_no"),
            F.sum("line_count").alias("line_count"),
            _concat_in_line_order("chunk_text", "\n").alias("record_text"),
        )
        .drop("start_line_no")
    )


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Deduplicate server log lines and assemble them into one row per record.

    A record between two start lines in the same chunk is assembled after a single shuffle. Only boundary lines, those
    before a chunk's first start line or from its last start line onward, are shuffled again.
    """
    chunk_keys = [*FILE_KEYS, "chunk"]
    # The boundary branch gets these null filters anyway. Applying them to all lines lets both branches share a shuffle.
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in chunk_keys)
    running = Window.partitionBy(*chunk_keys).orderBy("line_no")
    unbounded = running.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marked = (
        spread_unless_small(
            file_line_sequence().with_chunks(lines, "chunk").filter(keys_not_null),
            *chunk_keys,
        )
        .withColumn("start", _record_start())
        .withColumns(
            {
                "start_line_no": F.max("start").over(running),
                "last_start": F.max("start").over(unbounded),
            }
        )
    )
    is_interior = fill_null(F.col("start_line_no") < F.col("last_start"), False)
    boundary_lines = marked.filter(~is_interior).select(*LINE_KEYS, "line_text")
    return _assemble_within_chunks(marked.filter(is_interior)).unionByName(
        _assemble_across_chunks(boundary_lines)
    )


@job
def server_log_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reassemble multi-line server log records and write them to the `records` table.

    A line that begins with a date starts a record, and any other line is a continuation. Records are never truncated.
    Long records are concatenated per chunk in parallel, so only the final merge runs in a single task.
    """
    lines = read_log_lines(spark, data_dir, "server").drop("job")
    records = StoredTable(output_folder(spark, out_dir, "log-records") / "records")
    records.replace(assemble_multiline_records(lines))
    return records.read()


def timed_statements(lines: DataFrame) -> DataFrame:
    """Return one row per logged execution with `instance`, `logged_at`, `duration_ms` and the reassembled `sql`."""
    is_continuation = F.col("line_text").startswith("\t")
    is_timed = (F.col("log_level") == "LOG") & F.col("message").rlike(
        _TIMED_STATEMENT_PATTERN
    )
    duration_ms, sql = (
        F.regexp_extract("message", _TIMED_STATEMENT_PATTERN, group) for group in (1, 2)
    )
    header = make_struct(
        line_no=F.col("line_no"),
        logged_at=F.col("logged_at"),
        duration_ms=duration_ms.try_cast("double"),
    )
    fragments = materialize(
        parse_server_lines(
            lines.filter(is_continuation | F.col("line_text").contains("duration: "))
        )
        .filter(is_continuation | is_timed)
        .select(
            *LINE_KEYS,
            F.when(~is_continuation, header).alias("own_head"),
            F.when(is_continuation, F.col("line_text")).otherwise(sql).alias("sql"),
        )
        .transform(mark_successors)
    )
    # A line belongs to the preceding header only if the lines are contiguous. A gap starts a group with a null header.
    group_start = F.when(
        F.expr("own_head IS NOT NULL OR NOT follows"),
        make_struct(head=F.col("own_head")),
    )
    return (
        file_line_sequence()
        .latest(fragments, group_start, "opening")
        .filter("opening.head IS NOT NULL")
        .groupBy(*FILE_KEYS, F.col("opening.head").alias("head"))
        .agg(_concat_in_line_order("sql", "").alias("sql"))
        .select("instance", "head.logged_at", "head.duration_ms", "sql")
    )


@job
def slow_statement_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank normalised statements by total execution time, using the duration entries in all server logs.

    The report is written to a folder named after the run timestamp, sorted by total time descending.
    """
    report = (
        timed_statements(read_log_lines(spark, data_dir, "server"))
        .groupBy(statement_shape("sql").alias("statement_shape"))
        .agg(
            F.count("*").alias("executions"),
            F.count_distinct("instance").alias("instances"),
            F.sum("duration_ms").alias("total_ms"),
            F.avg("duration_ms").alias("mean_ms"),
            F.max("duration_ms").alias("max_ms"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    folder = str(
        output_folder(spark, out_dir, "slow-statements")
        / f"{utc_now():%Y%m%d_%H%M%S_%f}"
    )
    report.orderBy(F.desc("total_ms"), "statement_shape").write.parquet(folder)
    return spark.read.schema(report.schema).parquet(folder)


@job
def server_log_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log volume, errors, connections and statement duration per instance, hour and user."""
    return (
        read_server_entries(spark, data_dir)
        .select(
            *LINE_KEYS,
            floor_time("logged_at", HOUR).alias("hour_start"),
            "user_name",
            "log_level",
            F.col("message").startswith("connection received").alias("is_connection"),
            F.regexp_extract("message", _DURATION_PATTERN, 1)
            .try_cast("double")
            .alias("duration_ms"),
        )
        .distinct()
        .groupBy("instance", "hour_start", "user_name")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("log_level").isin(*ERROR_LEVELS)).alias("errors"),
            F.count_if(F.col("log_level") == "WARNING").alias("warnings"),
            F.count_if("is_connection").alias("connections"),
            F.count("duration_ms").alias("timed"),
            F.sum("duration_ms").alias("total_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


@job
def server_log_search(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = (),
    substrings: Sequence[str] = (),
    since: datetime = datetime.min,
    until: datetime = datetime.max,
    retention_days: int = 30,
) -> DataFrame:
    """Search the retained server logs by level, substring and time range. Runs the saved searches by default."""
    searches = (
        {"custom": LogSearch(levels, substrings)}
        if levels or substrings
        else SAVED_SEARCHES
    )
    entries = read_server_entries(spark, data_dir)
    is_retained = F.col("logged_at") >= newest(
        entries, "logged_at", less=retention_days * DAY
    )
    matched_searches = all_matching_labels(
        {name: search.matches() for name, search in searches.items()}
    )
    return (
        entries.filter(is_retained & Span(since, until).holds("logged_at"))
        .select(
            F.explode(matched_searches).alias("search_name"),
            *LINE_KEYS,
            "logged_at",
            "log_level",
            "message",
        )
        .distinct()
    )
