"""Regex search over the line text and labels of all log jobs.

Both jobs store the index in `<out_dir>/index`, so they share it when given the same `out_dir`.
"""

import json
from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.operators.trigram_index import RegexQuery, TrigramIndex
from fleetlake.plans.logs.parsing import FILE_KEYS, LINE_KEYS, parse_server_lines
from fleetlake.sources.files import SharedPath
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder

ENTRY_LABELS = ("pid", "user_name", "db_name", "log_level")
LABELS = ("instance", "job", *ENTRY_LABELS)


def open_log_index(spark: SparkSession, out_dir: str | None) -> TrigramIndex:
    return TrigramIndex(
        output_folder(spark, out_dir, "log-index") / "index", "line_text", LABELS
    )


def add_line_labels(lines: DataFrame) -> DataFrame:
    """Add label columns to log lines. Labels other than `instance` and `job` are set only for server log entries."""
    entry_labels = [
        F.when(F.col("job") == "server", F.col(label)).alias(label)
        for label in ENTRY_LABELS
    ]
    return parse_server_lines(lines).select(
        *LINE_KEYS, "job", *entry_labels, "line_text"
    )


def read_searches(json_text: str) -> Mapping[str, RegexQuery]:
    """Parse a JSON object that maps each search name to a `line` pattern and a `labels` object."""
    return {
        name: RegexQuery(**patterns) for name, patterns in json.loads(json_text).items()
    }


@job
def log_index_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add new lines to the log index, and return the total indexed line and file counts per job."""
    index = open_log_index(spark, out_dir)
    index.add(
        add_line_labels(read_table(spark, data_dir, "log_lines")), FILE_KEYS, "line_no"
    )
    return (
        index.rows.read()
        .groupBy("job")
        .agg(F.count("*").alias("lines"), F.count_distinct(*FILE_KEYS).alias("files"))
    )


@job
def log_pattern_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    line: str | None = None,
    labels: Sequence[str] = (),
    searches_path: str | None = None,
) -> DataFrame:
    """Search all logs by regex using the stored index, building the index first if it is missing.

    `line` can match anywhere in a line. Each item in `labels` is NAME=PATTERN and must fully match the instance, job,
    pid, user_name, db_name or log_level. Together they define a search named 'typed'. If neither is given, searches are
    loaded from the JSON file at `searches_path`, by default `saved_patterns.json`. Patterns use Java regex syntax and
    are never interpolated into SQL. An invalid pattern raises ValueError.
    """
    if invalid_labels := [label for label in labels if "=" not in label]:
        raise ValueError(f"labels are given as NAME=PATTERN, not as {invalid_labels}")
    if line is not None or labels:
        searches = {
            "typed": RegexQuery(line, dict(label.split("=", 1) for label in labels))
        }
    else:
        path = (
            SharedPath(spark, searches_path)
            if searches_path
            else files(__package__) / "saved_patterns.json"
        )
        searches = read_searches(path.read_text())
    index = open_log_index(spark, out_dir)
    if not index.exists():
        index.add(
            add_line_labels(read_table(spark, data_dir, "log_lines")),
            FILE_KEYS,
            "line_no",
        )
    return index.search(searches)
