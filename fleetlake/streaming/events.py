"""Streaming jobs over service events."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import fill_null, percent
from fleetlake.functions.times import (
    MINUTE,
    epoch_micros,
    floor_time,
    interval,
    time_literal,
)
from fleetlake.operators.ranking import newest
from fleetlake.operators.sequences import merge_spans
from fleetlake.plans.events.services import is_error
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.timed import Span, TimePartitionedTable
from fleetlake.sources.workspace import materialize, output_folder
from fleetlake.streaming.runner import (
    SINGLE_PASS,
    Journal,
    StreamOptions,
    run_stream,
    empty_batch,
)


@job
def event_ingest_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    bucket_minutes: int = 10,
    late_minutes: int = 10,
) -> DataFrame:
    """Ingest deduplicated events, and maintain `counts` of on-time and late events per time bucket and severity.

    An event is late if it was received more than `late_minutes` after it was created. Late events are also written in
    full to the `late_events` table.
    """
    folder = output_folder(spark, out_dir, "event-ingest")
    events = pace.follow(spark, data_dir, "app_events").withColumns(
        {
            "bucket_start": floor_time("created_at", bucket_minutes * MINUTE),
            "is_late": F.col("received_at")
            > F.col("created_at") + interval(late_minutes * MINUTE),
        }
    )
    journal = Journal(events, "bucket_start", ["event_id"], folder, pace)
    counts = TimePartitionedTable(folder / "counts", "bucket_start")
    late_events = TimePartitionedTable(folder / "late_events", "bucket_start")

    def refresh_outputs(span: Span) -> None:
        affected_events = journal.during(span)
        late_events.replace_span(
            affected_events.filter("is_late").drop("is_late"), span
        )
        count_exprs = [
            F.expr("count_if(NOT is_late) AS on_time"),
            F.expr("count_if(is_late) AS late"),
        ]
        counts.replace_span(
            affected_events.groupBy("bucket_start", "severity").agg(*count_exprs), span
        )

    journal.feed([counts, late_events], refresh_outputs)
    return counts.during()


@job
def live_error_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    bucket_minutes: int = 10,
    max_delay_minutes: int = 12 * 60,
) -> DataFrame:
    """Maintain event and error counts per origin and time bucket in `error_rates`, without storing on-time events.

    This is a low-cost feed for a live dashboard. Spark's state store deduplicates only within the watermark, which is
    `max_delay_minutes` behind the latest event. Older events cannot be distinguished from duplicates, so they are
    stored in full in the `late_events` table and counted separately in their bucket's `late_events` column.
    """
    folder = output_folder(spark, out_dir, "live-error-rates")
    group_keys = ["origin", "bucket_start"]
    events = pace.follow(spark, data_dir, "app_events").withColumn(
        "bucket_start", floor_time("created_at", bucket_minutes * MINUTE)
    )
    # A watermark needs a TIMESTAMP column. Converting via epoch microseconds avoids depending on the session time zone.
    watermarked = events.withColumn(
        "instant", F.timestamp_micros(epoch_micros("created_at"))
    ).withWatermark("instant", f"{max_delay_minutes} minutes")
    deduplicated = watermarked.select(
        "event_id", "instant", "created_at", *group_keys, is_error()
    )
    deduplicated = deduplicated.dropDuplicatesWithinWatermark(["event_id"]).withColumn(
        "is_admission", F.lit(True)
    )
    rates = StoredTable(folder / "error_rates")
    late_events = TimePartitionedTable(folder / "late_events", "created_at")

    def aggregate_counts(accepted: DataFrame) -> DataFrame:
        count_exprs = F.count("*").alias("events"), F.count_if("is_error").alias(
            "errors"
        )
        return accepted.groupBy(*group_keys).agg(
            *count_exprs, F.max("created_at").alias("newest")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        if rates.batch_id == batch_id:
            return
        accepted = batch.filter("is_admission")
        if rates.folders:
            watermark = (
                rates.read()
                .agg(F.max("newest") - interval(max_delay_minutes * MINUTE))
                .first()[0]
            )
            late_rows = batch.filter(
                F.isnull("is_admission")
                & (F.col("created_at") <= time_literal(watermark))
            )
            rejected = (
                late_rows.join(accepted, "event_id", "left_anti")
                .select(*events.columns)
                .distinct()
            )
            if span := Span.of(late_rows, "created_at"):
                late_events.add_unseen(rejected, ["event_id"], span)
        rates.append(aggregate_counts(accepted), batch_id)

    rates.create(aggregate_counts(empty_batch(deduplicated)))
    late_events.create(events)
    run_stream(
        deduplicated.unionByName(watermarked, allowMissingColumns=True),
        process_batch,
        folder,
        pace,
        [rates, late_events],
    )
    late_counts = late_events.during().select(
        *group_keys, F.lit(1).alias("late_events")
    )
    return (
        rates.read()
        .unionByName(late_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *[
                fill_null(F.sum(count_col), 0).alias(count_col)
                for count_col in ("events", "errors", "late_events")
            ]
        )
        .select(
            *group_keys,
            "events",
            "errors",
            percent("errors", "events").alias("error_pct"),
            "late_events",
        )
    )


def build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's events per time slot. A slot is no longer than `gap`, so its events share a session."""
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id", floor_time("created_at", gap).alias("slot"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("last_event_at"),
            F.count("*").alias("events"),
            F.count_if("is_error").alias("errors"),
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's partial or full sessions that are at most `gap` apart."""
    sum_exprs = [
        F.sum(count_col).alias(count_col) for count_col in ("events", "errors")
    ]
    return merge_spans(
        partial_sessions, ["user_id"], "started_at", "last_event_at", gap, sum_exprs
    )


@job
def user_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each user's events into the `sessions` table. Inactivity over `gap_minutes` starts a new session.

    New events are merged with stored sessions within the gap, so a late event may merge two sessions. A session is
    active if its last event is within the gap of the latest event in the whole stream.
    """
    folder = output_folder(spark, out_dir, "user-sessions")
    gap = gap_minutes * MINUTE
    events = pace.follow(spark, data_dir, "app_events").select(
        "event_id", "user_id", "created_at", is_error()
    )
    processed_events = TimePartitionedTable(folder / "counted", "created_at")
    sessions = TimePartitionedTable(
        folder / "sessions", "last_event_at", bucket_by="user_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        span = processed_events.span_to_update(batch, "user_id")
        if span is None:
            return
        new_events = materialize(
            processed_events.unseen(
                batch.distinct(), ["event_id"], replace(span, keys=None)
            )
        )
        # Write the sessions first, with the batch ID, so each of the two writes happens exactly once across restarts.
        if sessions.batch_id != batch_id:
            affected_span = span.widened(before=gap).onwards()
            partial_sessions = sessions.during(affected_span).unionByName(
                build_partial_sessions(new_events, gap)
            )
            sessions.replace_span(
                merge_sessions(partial_sessions, gap), affected_span, batch_id
            )
        processed_events.add(new_events.select("event_id", "created_at"), span)

    processed_events.create(events.select("event_id", "created_at"))
    sessions.create(build_partial_sessions(empty_batch(events), gap))
    run_stream(events, process_batch, folder, pace, [processed_events, sessions])
    is_active = F.col("last_event_at") >= newest(
        processed_events.during(), "created_at", less=gap
    )
    return sessions.during().withColumn("active", is_active)
