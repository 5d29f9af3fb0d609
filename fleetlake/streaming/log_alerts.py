"""Configurable alerts on the lines of any log job.

A line without a timestamp inherits one from its *anchor*, the nearest preceding timestamped line in its file. Lines
can arrive out of order, so a closer anchor may arrive later. Even so, the stream stores only two kinds of lines, each
with its closest known anchor: *hits*, which match a rule, and *end markers* (kind `end`), whose next line has not been
seen. Any line still to arrive has an end marker between it and its anchor, and a file shipped in order has only one.

Hits are partitioned by their anchor's day, so a batch reads only the days whose alerts it can change. Hits without
their own timestamp (kind `borrower`) are scanned for re-anchoring only when a line arrives out of order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import all_matching_labels, fill_null, make_struct
from fleetlake.functions.times import DATE_TIME_PATTERN, try_parse_timestamp
from fleetlake.operators.joins import join_lookup
from fleetlake.plans.logs.parsing import FILE_KEYS, LINE_KEYS, file_line_sequence
from fleetlake.plans.logs.rules import LogRules
from fleetlake.sources.stored import PartitionFilter, StoredTable
from fleetlake.sources.timed import TimePartitionedTable
from fleetlake.sources.workspace import materialize, output_folder
from fleetlake.streaming.runner import (
    SINGLE_PASS,
    StreamOptions,
    run_stream,
    empty_batch,
)

_STORED_COLUMNS = [*LINE_KEYS, "alert_names", "anchor", "kind"]
# The `day` partition value for end markers and for hits without an anchor. It sorts before all dates.
_UNDATED_PARTITION = "-"


def _kind_partition_filter(kind: str) -> PartitionFilter:
    return lambda partition: partition.startswith(f"kind={kind}/")


def _date_partition_filter(start: datetime) -> PartitionFilter:
    return lambda partition: partition.partition("/day=")[2] >= start.date().isoformat()


def _with_day_partition(changed_lines: DataFrame) -> DataFrame:
    """Add the `day` column. A re-anchored hit also gets a row in its previous day, to supersede the version there."""
    days = F.array_distinct(
        F.array_compact(F.expr("array(date(anchor.logged_at), date(former.logged_at))"))
    )
    dated_lines = changed_lines.select(
        *_STORED_COLUMNS,
        F.explode_outer(F.when(F.col("kind") != "end", days)).alias("day"),
    )
    return dated_lines.withColumn(
        "day", fill_null(F.col("day").cast("string"), _UNDATED_PARTITION)
    )


def _line_anchor() -> Column:
    """Return the line as its own anchor if it starts with a valid timestamp, optionally after a bracket; else null."""
    logged_at = try_parse_timestamp(
        F.regexp_extract("line_text", rf"^\[?({DATE_TIME_PATTERN})", 1)
    )
    return F.when(
        logged_at.isNotNull(),
        make_struct(line_no=F.col("line_no"), logged_at=logged_at),
    )


def _reanchor_candidates(
    batch: DataFrame, end_markers: DataFrame, lines_table: StoredTable
) -> DataFrame:
    """Return the stored hits without their own timestamp, for files with out-of-order or repeated lines in the batch."""
    if any(map(_kind_partition_filter("borrower"), lines_table.partitions)):
        first_line_nos = batch.groupBy(*FILE_KEYS).agg(
            F.min("line_no").alias("first_no")
        )
        last_line_nos = end_markers.groupBy(*FILE_KEYS).agg(
            F.max("line_no").alias("last_no")
        )
        out_of_order_files = materialize(
            first_line_nos.join(last_line_nos, FILE_KEYS)
            .filter("first_no <= last_no")
            .select(*FILE_KEYS)
        )
        if not out_of_order_files.isEmpty():
            return join_lookup(
                lines_table.read(_kind_partition_filter("borrower"))[_STORED_COLUMNS],
                out_of_order_files,
                FILE_KEYS,
                "left_semi",
                salt_by="line_no",
            )
    return batch.limit(0)


def _resolve_anchors(batch: DataFrame, lines_table: StoredTable) -> DataFrame:
    """Return all end markers after a batch, plus hits that are new or have a closer anchor than their `former` one."""
    end_markers = lines_table.read(_kind_partition_filter("end"))[_STORED_COLUMNS]
    line_sequence = file_line_sequence()
    is_stored_hit = F.col("kind") == "borrower"
    lines = (
        batch.unionByName(_reanchor_candidates(batch, end_markers, lines_table))
        .unionByName(end_markers)
        .groupBy(*LINE_KEYS)
        .agg(
            F.max("anchor").alias("known"),
            F.max(F.when(is_stored_hit, F.struct("anchor"))).alias("former"),
            F.max(F.when(F.col("kind") != "end", F.col("alert_names"))).alias(
                "alert_names"
            ),
            F.bool_or(~is_stored_hit).alias("may_end"),
        )
    )
    # The last line of a chunk is treated as an end marker, which stores an extra row but is harmless.
    next_line_no = F.lead("line_no").over(
        Window.partitionBy(*FILE_KEYS, line_sequence.chunk).orderBy("line_no")
    )
    is_changed_hit = F.expr(
        "size(alert_names) > 0 AND former IS DISTINCT FROM struct(anchor)"
    )
    inherits_timestamp = F.expr("anchor.line_no IS DISTINCT FROM line_no")
    kind_conditions = {
        "hit": is_changed_hit & ~inherits_timestamp,
        "borrower": is_changed_hit & inherits_timestamp,
        "end": F.expr("may_end AND following - 1 IS DISTINCT FROM line_no"),
    }
    return (
        line_sequence.running_max(lines, F.col("known"), "anchor")
        .withColumn("following", next_line_no)
        .withColumn("kind", F.explode(all_matching_labels(kind_conditions)))
        .select(*_STORED_COLUMNS, F.col("former.anchor").alias("former"))
    )


def _timestamped_hits(hit_versions: DataFrame) -> DataFrame:
    """Return one row per anchored hit and rule, with the timestamp of the hit's closest anchor."""
    anchored = hit_versions.filter("anchor IS NOT NULL").withColumn(
        "alert_name", F.explode("alert_names")
    )
    return anchored.groupBy(*LINE_KEYS, "alert_name").agg(
        F.max_by("anchor.logged_at", "anchor.line_no").alias("logged_at")
    )


def _recompute_alerts(
    alerts: TimePartitionedTable,
    rules: LogRules,
    lines_table: StoredTable,
    changed_hits: DataFrame,
) -> None:
    """Recompute each instance's alerts from the earliest time that the changed hits can affect."""
    affected_times = F.explode(F.array("anchor.logged_at", "former.logged_at")).alias(
        "resolved_at"
    )
    changes = changed_hits.select("instance", affected_times).dropna()
    if span := alerts.span_to_update(changes, "instance"):
        # An alert that overlaps the span is recomputed from its start, however long ago that was.
        overlapping_alerts = alerts.during(span.onwards()).select(
            "instance", "fired_at"
        )
        read_span = (
            alerts.span_to_update(changes.union(overlapping_alerts), "instance")
            .widened(before=rules.max_window)
            .onwards()
        )
        stored_hits = lines_table.read(_date_partition_filter(read_span.first))[
            _STORED_COLUMNS
        ]
        hit_versions = read_span.with_start(
            stored_hits.unionByName(changed_hits[_STORED_COLUMNS])
        ).dropna(subset="span_start")
        hits = read_span.inside(_timestamped_hits(hit_versions), "logged_at")
        alerts.replace_span(rules.alerts(hits), span.onwards())


@job
def log_rule_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    rules_path: str | None = None,
) -> DataFrame:
    """Evaluate log rules at every whole minute, and maintain each alert's start and end time in the `alerts` table.

    `rules_path` is a JSON file like `plans/logs/alert_rules.json`, which detects failed archiving, deadlocks and failed
    backups; the rules must not change for a given `out_dir`. Each alert also reports its `peak_count` in one window and
    its total `line_count`. `resolved_at` is when it ends if no more lines arrive, and may be in the future.

    Duplicate lines count once, and a late line may create, extend, merge or shift alerts. A line without a timestamp
    inherits the nearest preceding one in its file, and is skipped until there is one.
    """
    folder = output_folder(spark, out_dir, "log-alerts")
    rules = LogRules.load(spark, rules_path)
    lines = pace.follow(spark, data_dir, "log_lines").filter(
        F.col("job").isin(rules.jobs)
    )
    lines = lines.select(
        *LINE_KEYS, rules.matched_by_line(), _line_anchor(), F.lit("new")
    ).toDF(*_STORED_COLUMNS)
    lines_table = StoredTable(
        folder / "lines", partition_by=["kind", "day"], sort_by=LINE_KEYS
    )
    alerts = TimePartitionedTable(folder / "alerts", "resolved_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed_lines = materialize(_resolve_anchors(batch, lines_table))
        # Write the alerts first, so a restart between the two writes detects the same hits as changed again.
        _recompute_alerts(
            alerts, rules, lines_table, changed_lines.filter("kind != 'end'")
        )
        lines_table.replace(
            _with_day_partition(changed_lines), _kind_partition_filter("end")
        )

    lines_table.create(lines.withColumn("day", F.lit(_UNDATED_PARTITION)))
    alerts.create(rules.alerts(_timestamped_hits(empty_batch(lines))))
    run_stream(lines, process_batch, folder, pace, [lines_table, alerts])
    return alerts.during()
