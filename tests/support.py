"""Test helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.catalog import load_reference_sql
from fleetlake.sources.files import SharedPath
from fleetlake.sources.schemas import SCHEMAS
from fleetlake.sources.stored import ControlTable, StoredTable


def sample_tables_dir(scale_factor: str) -> str:
    """Return the directory of generated sample tables for a scale factor such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def arrow_table(table_name: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def add_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping[str, object]] | pa.Table
) -> str:
    """Append rows to a table as a new Parquet file and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(table, table_dir / f"part-{file_index:04}.parquet")
    # Streaming file sources order files by modification time, so set it explicitly to avoid ties.
    os.utime(
        table_dir / f"part-{file_index:04}.parquet", (file_index + 1, file_index + 1)
    )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> tuple:
    """Return a null-safe sort key for a value of any type. Floats are rounded to five significant digits."""
    if isinstance(value, float):
        return 2, f"{value + 0.0:.4e}"
    return (2, "") if isinstance(value, list) else (value is not None, str(value))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    rows = list(map(tuple, rows))
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    return sorted(
        rows,
        key=lambda row: [
            _sort_key(row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = _sort_rows(
        _to_tuples(actual.toArrow() if isinstance(actual, DataFrame) else actual)
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the result's column names, types and rows match those of the job's reference SQL."""
    actual = result_df.toArrow()
    expected = run_sql(load_reference_sql(job_name), data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_types, expected_types = (
        [getattr(dtype, "value_type", dtype) for dtype in table.schema.types]
        for table in (actual, expected)
    )
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    assert_rows_equal(actual, _to_tuples(expected))


def stored(spark: SparkSession, table_dir: Path) -> StoredTable:
    """Open a table that a job has written."""
    return StoredTable(SharedPath(spark, str(table_dir)))


def control_values(spark: SparkSession, table_dir: Path) -> dict[str, str]:
    return ControlTable(SharedPath(spark, str(table_dir))).values


def physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


class ShuffleMetrics(NamedTuple):
    """Rows and bytes written by a shuffle, and the number of tasks that read it."""

    rows: int
    bytes: int
    readers: int


def _iter_shuffles(
    node: JavaObject, n_readers: int | None = None
) -> Iterator[ShuffleMetrics]:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffles(node.plan(), n_readers)
    elif name == "AQEShuffleRead":
        yield from _iter_shuffles(node.child(), node.partitionSpecs().size())
    else:
        if name == "Exchange":
            write_metrics = (
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            )
            yield ShuffleMetrics(*write_metrics, n_readers or node.numPartitions())
        for i in range(node.children().size()):
            yield from _iter_shuffles(node.children().apply(i))


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the DataFrame and return metrics for each shuffle, last shuffle first."""
    df.collect()
    return list(_iter_shuffles(df._jdf.queryExecution().executedPlan()))
