"""Tests for stored tables and file formats."""

import os
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from fleetlake.sources import task_files
from fleetlake.sources.bulk_text import read_bulk_text
from fleetlake.sources.csv_files import write_csv
from fleetlake.sources.files import SharedPath
from fleetlake.sources.latest import UpsertTable
from fleetlake.sources.log_files import read_log_files
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import literal_table
from fleetlake.sources.timed import ALL_TIME, Span, TimePartitionedTable
from fleetlake.sources.workspace import output_folder, shared_folder
from fleetlake.streaming.log_files import tail_log_files
from tests.support import assert_rows_equal, physical_plan, stored
from tests.test_streams import remove_last_commit


def test_failed_or_rejected_write_leaves_table_unchanged(spark, tmp_path):
    def fail_validation(df):
        raise ValueError("refused")

    table = stored(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "broken row").isNull())
        )
    with pytest.raises(ValueError, match="refused"):
        table.replace(spark.range(5), verify=fail_validation)
    assert_rows_equal(stored(spark, tmp_path).read(), [(0,), (1,)])


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = stored(spark, tmp_path)
    second_writer = stored(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert stored(spark, tmp_path).read().count() == 1


def test_compaction_preserves_rows_and_cleanup_deletes_only_current_run_files(
    spark, tmp_path
):
    def open_table():
        return StoredTable(SharedPath(spark, str(tmp_path)), partition_by=["side"])

    def make_df(*rows):
        return literal_table(spark, rows, "id int, side string")

    open_table().append(make_df((1, "a"), (2, "b")))
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    table = open_table()
    table.append_new(make_df((1, "a"), (3, "a")), ["id"])
    table.compact(max_writes=1)
    table.release_superseded()

    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, "a")])
    assert len(table.folders) == 2
    assert (
        previous_run_files < set(tmp_path.rglob("*.parquet"))
        and len(list(tmp_path.rglob("*.parquet"))) == 3
    )
    superseded_dirs = [
        str(path.parent) for path in previous_run_files if path.parent.name == "side=a"
    ]
    assert stored(spark, tmp_path).superseded() == superseded_dirs


def test_upsert_table_compacts_merges_without_rewriting_base_snapshot(spark, tmp_path):
    table = UpsertTable(SharedPath(spark, str(tmp_path)), ["key"], ["version"])
    for rows in (
        [("a", 1), ("b", 5), ("c", 1)],
        [("a", 3), ("a", 2)],
        [("a", 2), ("b", 4), ("d", 1)],
    ):
        table.merge(literal_table(spark, rows, "key string, version int"))
    base_snapshot = table.folders[0]
    table.compact(max_writes=2)
    table.release_superseded()
    assert_rows_equal(
        UpsertTable(table.root, ["key"], ["version"]).read(),
        [("a", 3), ("b", 5), ("c", 1), ("d", 1)],
    )
    assert table.folders[0] == base_snapshot
    assert (
        len(list(tmp_path.glob("data/*"))),
        len(list(tmp_path.glob("versions/*.json"))),
    ) == (2, 1)


def test_replace_span_rewrites_only_affected_day_then_only_affected_hours(
    spark, tmp_path
):
    def make_df(label, *hours):
        return literal_table(
            spark,
            [(midnight + timedelta(hours=hour), label) for hour in hours],
            "ts timestamp_ntz, label string",
        )

    midnight = datetime(2025, 3, 30)
    table = TimePartitionedTable(SharedPath(spark, str(tmp_path)), "ts")
    table.add(make_df("old", -1, 1, 2.5, 5), ALL_TIME)
    previous_day_dir = table.folders[0]
    table.replace_span(
        make_df("new", 2, 3, 4),
        Span(midnight + timedelta(hours=2), midnight + timedelta(hours=3)),
    )
    assert_rows_equal(
        table.during(), make_df("old", -1, 1, 5).union(make_df("new", 2, 3)).collect()
    )
    assert previous_day_dir in table.folders

    unchanged_dirs = set(table.folders[:3])
    half_past_three = midnight + timedelta(hours=3.5)
    table.replace_span(
        make_df("newest", 30), Span(half_past_three, half_past_three).onwards()
    )
    assert_rows_equal(
        table.during().select("label"), zip(["old", "old", "new", "new", "newest"])
    )
    assert (
        unchanged_dirs < set(table.folders)
        and "period=2025-03-30T02" in table.partitions
    )


def test_output_folder_defaults_to_unique_path_on_shared_storage(spark):
    first, second = (str(output_folder(spark, None, "job")) for _ in range(2))
    assert first != second and first.startswith(shared_folder(spark))
    assert str(output_folder(spark, "/somewhere/else/", "job")) == "/somewhere/else"


def test_shared_folder_requires_and_uses_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_spark)
    cluster_spark.conf.get.return_value = "hdfs:///scratch/"
    assert shared_folder(cluster_spark) == "hdfs:///scratch/"
    cluster_spark.sparkContext.getCheckpointDir.return_value = (
        "hdfs://namenode/scratch/1234"
    )
    shared_folder(cluster_spark)
    cluster_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch/"
    )


def test_read_bulk_text_skips_end_of_data_marker(spark, tmp_path):
    (tmp_path / "dump.txt").write_text("1\t\\\\.\n2\t\\N\n3\t\n4\t\\\\t\\t\n\\.\n")
    parsed_df = read_bulk_text(spark, str(tmp_path), "id int, note string").drop(
        "dump_line"
    )
    assert_rows_equal(parsed_df, [(1, "\\."), (2, None), (3, ""), (4, "\\t\t")])


def test_write_csv_uses_standard_quoting_and_escaping(spark, tmp_path):
    write_csv(
        literal_table(
            spark,
            [(None, ""), ('a "b"', " c\\"), ("d,e", "f\rg")],
            "x string, y string",
        ),
        str(tmp_path / "csv"),
    )
    (csv_file,) = (tmp_path / "csv").glob("*.csv")
    assert csv_file.read_bytes() == b'x,y\n,""\n"a ""b""", c\\\n"d,e","f\rg"\n'


def test_tailing_growing_log_files_matches_batch_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetlake.sources.log_files.BLOCK_BYTES", 100)
    root = tmp_path / "raw logs"
    files = {
        ("db 1+%41", "server/a.log"): [
            f" línea\t{i} 😀\r" * (i % 3) for i in range(200)
        ],
        ("db2", "b.log"): ["same", "same", "long " * 200, "", "last"],
    }
    contents = {
        root.joinpath(*file): "".join(f"{line}\n" for line in lines).encode()
        for file, lines in files.items()
    }
    expected = [
        (
            *file,
            index + 1,
            sum(len(previous_line.encode()) + 1 for previous_line in lines[:index]),
            line,
        )
        for file, lines in files.items()
        for index, line in enumerate(lines)
    ]
    # Partial writes end mid-character, at a line boundary and within a long line, and one file appears late.
    for lengths in ([4], [1000, 10], [1000, 500], [None, None], [None, None]):
        for (path, content), length in zip(contents.items(), lengths, strict=False):
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content[:length])
        tailed_df = tail_log_files(spark, str(root), str(tmp_path / "out"))
    assert_rows_equal(tailed_df, expected)
    assert_rows_equal(read_log_files(spark, str(root)), expected)


def test_log_lines_are_ingested_exactly_once_across_rotation_and_batch_replay(
    spark, tmp_path
):
    log = tmp_path / "logs" / "db" / "app.log"
    log.parent.mkdir(parents=True)

    def append_lines(*lines):
        with log.open("a") as file:
            file.writelines(f"{line}\n" for line in lines)

    def tail_logs():
        return tail_log_files(spark, str(tmp_path / "logs"), str(tmp_path / "out"))

    append_lines("banner", "a1")
    tail_logs()
    append_lines("a2")
    log.rename(f"{log}.1")
    append_lines("banner", "b1", "b2", "b3")
    tail_logs()
    remove_last_commit(tmp_path / "out")
    append_lines("b4")
    log.with_suffix(".log.1").rename(f"{log}.2")
    log.with_suffix(".log.1").write_bytes(log.read_bytes())
    log.with_suffix(".log.3.gz").write_text("made up, and not to be read\n")
    log.write_text("banner\nc1\n")

    # The replayed batch sees only its original files, so the next batch picks up the end of the copied file.
    offsets = [0, 7, 10, 0, 7, 10, 13, 0, 7, 16]
    lines = zip(
        range(1, 11),
        offsets,
        "banner a1 a2 banner b1 b2 b3 banner c1 b4".split(),
        strict=True,
    )
    assert_rows_equal(tail_logs(), [("db", "app.log", *line) for line in lines])


@pytest.mark.parametrize(
    ("states", "expected"),
    [
        (
            [
                {"log": "a b"},
                {"log": "a b c", "log.1": "a"},
                {"log": "x", "log.1": "a b c d"},
            ],
            {"log": "a b c d x"},
        ),
        (
            [
                {"log": "a b c", "log.1": "a"},
                {"log": "x", "log.1": "a b"},
                {"log": "y", "log.1": "x", "log.2": "a b"},
            ],
            {"log": "a b c x y"},
        ),
        (
            [
                {"log": "a b", "log-20250401": "a", "twin": "a b"},
                {"log-20250401": "a z"},
            ],
            {"log": "a b", "log-20250401": "a z", "twin": "a b"},
        ),
    ],
    ids=["copy goes further", "copy ends early", "no copy after all"],
)
def test_batch_during_copytruncate_does_not_duplicate_lines(
    spark, tmp_path_factory, side_by_side, request, states, expected
):
    def check(states, expected):
        base_dir = tmp_path_factory.mktemp("rotation")
        (instance_dir := base_dir / "logs" / "db").mkdir(parents=True)
        for files in states:
            for name, lines in files.items():
                (instance_dir / name).write_text(
                    "".join(f"{line}\n" for line in lines.split())
                )
            tailed_df = tail_log_files(
                spark, str(base_dir / "logs"), str(base_dir / "out")
            )
        expected_rows = [
            (name, *line)
            for name, lines in expected.items()
            for line in enumerate(lines.split(), start=1)
        ]
        assert_rows_equal(tailed_df["file_path", "line_no", "line_text"], expected_rows)

    side_by_side(request, check)


def test_task_uris_are_converted_for_pyarrow_and_unsupported_schemes_are_rejected():
    assert task_files._to_arrow_uri("s3a://bucket/logs") == "s3://bucket/logs"
    with pytest.raises(ValueError, match="tasks cannot open"):
        task_files.resolve_filesystem("ftp://host/logs")


def test_upsert_table_read_shuffles_only_merged_keys(spark, tmp_path):
    table = UpsertTable(SharedPath(spark, str(tmp_path)), ["key"], ["version"])
    table.replace(spark.range(1000).selectExpr("id AS key", "1 AS version"))
    table.merge(spark.range(999, 1001).selectExpr("id AS key", "2 AS version"))
    assert_rows_equal(table.read().groupBy("version").count(), [(1, 999), (2, 2)])
    unchanged_keys_plan, _, merged_keys_plan = physical_plan(table.read()).partition(
        "Window"
    )
    assert (
        "BroadcastHashJoin LeftAnti" in unchanged_keys_plan
        and "- Exchange" not in unchanged_keys_plan
    )
    assert "BroadcastHashJoin LeftSemi" in merged_keys_plan
