"""Test that skew-aware operators return the same results as their naive equivalents."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetlake.catalog import all_jobs
from fleetlake.operators import joins
from fleetlake.operators.alerting import firing_points, firing_runs
from fleetlake.operators.joins import (
    TILE_KEYS,
    broadcast_if_small,
    join_on_substring,
    split_into_tiles,
)
from fleetlake.operators.ranking import number_rows, top_per_group
from fleetlake.operators.sequences import ChunkedSequence
from fleetlake.sources.tables import literal_table
from tests.awkward import START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    collect_shuffle_metrics,
)


def test_chunked_sequence_propagates_values_across_chunks_including_empty_ones(spark):
    rng = random.Random(0)
    rows = [
        (key, pos, rng.choice([None] * 5 + [pos]))
        for key in "ab"
        for pos in sorted(rng.sample(range(400), 60))
    ]
    expected = []
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        total, latest = 0, None
        for key, pos, value in group:
            previous = latest
            latest = latest if value is None else value
            total = total + (value or 0)
            expected.append((key, pos, value, total, latest, previous))

    df = literal_table(spark, rows, "key string, at int, value int")
    sequence = ChunkedSequence(["key"], ["at"], F.expr("at div 16"))
    for col_index, scan in enumerate(
        (sequence.running_sum, sequence.latest, sequence.previous), start=3
    ):
        assert_rows_equal(
            scan(df, F.col("value"), "result"),
            [(*row[:3], row[col_index]) for row in expected],
        )


def test_single_key_window_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(10_000).withColumn("key", F.expr("id div 10000"))
    summed_df = ChunkedSequence(["key"], ["id"], F.expr("id div 100")).running_sum(
        df, F.lit(1), "n"
    )
    task_counts = (
        summed_df.filter("n = id + 1")
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in task_counts) == 10_000
        and max(row["count"] for row in task_counts) < 4_000
    )


def test_same_timestamp_burst_is_split_across_tasks_and_preserves_order(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetlake.operators.sequences.BURST_ROWS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    hours_by_key = {
        "hot": [0] * 10 + [1] * 1500 + [2] * 10 + [5] * 120,
        "calm": [0, 1, 1, 7],
    }
    rows, expected = [], []
    for key, hours in hours_by_key.items():
        total, latest = 0, None
        for seq_no, hour in enumerate(hours):
            value = seq_no if rng.random() < 0.02 else None
            previous = latest
            latest = latest if value is None else value
            total = total + (value or 0)
            rows.append((key, START + timedelta(hours=hour), seq_no, value))
            expected.append((key, seq_no, total, previous))

    df = literal_table(
        session,
        rng.sample(rows, len(rows)),
        "key string, ts timestamp_ntz, no int, value int",
    )
    sequence = ChunkedSequence.over_time(["key"], ["ts", "no"])
    for col_index, scan in enumerate(
        (sequence.running_sum, sequence.previous), start=2
    ):
        result = (
            scan(df, F.col("value"), "result")
            .select("key", "no", "result", F.spark_partition_id())
            .toArrow()
        )
        assert_rows_equal(
            result.select([0, 1, 2]), [(*row[:2], row[col_index]) for row in expected]
        )
        assert max(Counter(result[3].to_pylist()).values()) < len(rows) / 2


@pytest.mark.parametrize(
    "name",
    ["vehicle_daily_summary", "replication_conflict_log", "conflict_policy_winners"],
)
def test_burst_splitting_does_not_change_job_output(spark, awkward, monkeypatch, name):
    monkeypatch.setattr("fleetlake.operators.sequences.BURST_ROWS", 2)
    monkeypatch.setattr(
        "fleetlake.operators.sequences.is_evidently_small", lambda df: False
    )
    assert_matches_sql(all_jobs()[name](spark, awkward), name, awkward)


def test_rows_are_numbered_across_range_partitions_with_skewed_first_sort_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(500).withColumn("score", F.expr("if(id % 5 = 0, id, 7)"))
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    numbered_df = number_rows(df, [F.desc("score"), "id"], "n")
    assert_rows_equal(
        numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, start=1)]
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2),
        ["key"],
        ["id"],
        3,
    )
    assert "row_number(), 3, Partial" in physical_plan(top_df)


def test_tiled_join_bounds_hot_key_tile_size_and_emits_each_pair_once(spark):
    left_df = spark.range(150).selectExpr("id AS a", "if(id < 120, 0, id) AS key")
    right_df = spark.range(100, 190).selectExpr("id AS b", "if(id < 140, id, 0) AS key")
    left_tiles_df, right_tiles_df = split_into_tiles(
        left_df, right_df, ["key"], ("a", "b"), block_rows=20
    )
    joined_rows = left_tiles_df.join(right_tiles_df, ["key", *TILE_KEYS]).collect()
    assert Counter((row.a, row.b) for row in joined_rows) == Counter(
        (row.a, row.b) for row in left_df.join(right_df, "key").collect()
    )
    assert max(Counter(row[:3] for row in joined_rows).values()) < 2 * 20 * 20


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin(skew=true)")],
)
def test_hot_key_join_to_aggregate_uses_broadcast_or_skew_join(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=4).withColumn(
        "key", F.expr("if(id < 100, id, 0)")
    )
    joined_df = df.join(broadcast_if_small(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 20_000
    assert strategy in physical_plan(joined_df)


def test_broadcast_size_estimate_includes_string_and_array_contents(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(
        spark.sql("SELECT 'a' AS text, array(1) AS numbers, string(NULL) AS nothing")
    )
    assert joins.fits_broadcast(spark.range(0))
    assert not joins.fits_broadcast(
        spark.sql("SELECT array(named_struct('text', repeat('a', 10000))) AS nested")
    )
    assert not joins.fits_broadcast(
        spark.sql("SELECT map(1, sequence(1, 2000)) AS numbers")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(300).withColumn(
        "key", F.expr("CASE WHEN id < 200 THEN 0 WHEN id < 290 THEN id END")
    )
    lookup_df = spark.range(0, 260, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how, salt_by="id")
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how).collect())
    assert "_salt" in physical_plan(joined_df)


def test_substring_join_is_literal_and_matches_once(spark):
    texts = ["", "aXa.a", "ñ😀b"]
    needles = ["", "a", ".", "%", "x", "😀b", "aXa.a!"]
    joined_df = join_on_substring(
        literal_table(spark, zip(texts), "text string"),
        "text",
        literal_table(spark, zip(needles), "needle string"),
        "needle",
    )
    assert_rows_equal(
        joined_df.select("text", "needle"),
        [(text, needle) for text in texts for needle in needles if needle in text],
    )


def test_firing_runs_are_merged_across_chunk_boundaries(spark):
    rng, points, expected = random.Random(0), [], []
    for series, hold_minutes in enumerate([0, 1, 5, 10] * 5):
        ts, runs = START, [[]]
        for _ in range(200):
            gap_seconds = rng.choice([30, 60, 240, 299, 300] * 12 + [301])
            ts += timedelta(seconds=gap_seconds)
            condition_met = rng.random() > (0.01 if series % 3 else 0.2)
            points.append((series, ts, condition_met, hold_minutes))
            if gap_seconds > 300 or not condition_met:
                runs.append([])
            if condition_met:
                runs[-1].append(ts)
        for run in runs:
            if firing_times := [
                ts for ts in run if ts >= run[0] + timedelta(minutes=hold_minutes)
            ]:
                expected.append((series, run[0], firing_times[0], run[-1]))

    points_df = literal_table(
        spark, points, "series int, ts timestamp_ntz, meets boolean, hold_minutes int"
    )
    assert_rows_equal(
        firing_runs(points_df, ["series"], timedelta(minutes=10)), expected
    )


def mostly_healthy_points(spark, count: int):
    """Generate ten series at one-minute intervals. Only the first two points of each meet the alert condition."""
    return spark.range(count, numPartitions=2).selectExpr(
        "id % 10 AS series",
        "TIMESTAMP_NTZ '2025-03-29 00:00:00' + id DIV 10 * INTERVAL 1 MINUTE AS ts",
        "id < 20 AS meets",
        "1 AS hold_minutes",
        "xxhash64(id) AS measure",
    )


@pytest.mark.parametrize(("count", "tasks"), [(1000, 1), (2000, 4)])
def test_points_are_sorted_in_all_partitions_unless_input_is_small(spark, count, tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 10_000)
    points_df = mostly_healthy_points(session, count).join(
        session.range(10).toDF("series"), "series"
    )
    (shuffle,) = collect_shuffle_metrics(
        firing_points(points_df, ["series"], timedelta(minutes=1))
    )
    assert shuffle.readers == tasks


def test_point_values_are_not_shuffled_when_condition_is_not_met(spark):
    def measure_shuffle_bytes(*value_cols):
        runs_df = firing_runs(
            mostly_healthy_points(spark, 10_000),
            ["series"],
            timedelta(minutes=1),
            value_cols,
        )
        return collect_shuffle_metrics(runs_df)[-1].bytes

    assert measure_shuffle_bytes("measure") < 1.2 * measure_shuffle_bytes()


def test_run_reports_value_at_firing_time_and_ends_on_false_or_null_condition(spark):
    condition_flags = [True, True, False, True, True, None, True, True]
    times = [START + timedelta(minutes=minute) for minute in range(8)]
    rows = [
        (None, times[i], condition_met, 1, None if i == 7 else i)
        for i, condition_met in enumerate(condition_flags)
    ]
    points_df = literal_table(
        spark,
        rows,
        "series string, ts timestamp_ntz, meets boolean, hold_minutes int, measure int",
    )
    assert_rows_equal(
        firing_runs(points_df, ["series"], timedelta(minutes=1), ["measure"]),
        [
            (None, times[i - 1], times[i], times[i], measure)
            for i, measure in {1: 1, 4: 4, 7: None}.items()
        ],
    )
