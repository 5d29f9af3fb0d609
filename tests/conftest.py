from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fleetlake import build_session
from fleetlake.session import clone_session
from fleetlake.sources.schemas import SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.support import add_rows, sample_tables_dir

JVM_OPTIONS = "-Xms3g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
LOCAL_FILE_SYSTEM = "org.apache.hadoop.fs.LocalFileSystem"
CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Deliberately not UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Madrid",
            # Skip checksum files and symlink lookups so the many small writes spawn far fewer shell commands.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_FILE_MANAGER,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def checksummed(spark: SparkSession) -> SparkSession:
    """Return a session that uses Hadoop's checksummed LocalFileSystem, which RocksDB requires to upload its state."""
    return clone_session(
        spark, {"fs.file.impl": LOCAL_FILE_SYSTEM, "fs.file.impl.disable.cache": "true"}
    )


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def last_written(monkeypatch: pytest.MonkeyPatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each table, including its query plan, keyed by table name."""
    written_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        written_dfs[Path(path).parents[1].name] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture(scope="session")
def side_by_side(spark: SparkSession) -> Iterator[Callable]:
    """Run the selected cases of a parametrised test concurrently, since one small Spark job leaves most cores idle.

    `side_by_side(request, check)` calls `check` with each case's parameters and re-raises the current case's exception.
    """
    futures: dict[str, Future] = {}
    pool = ThreadPoolExecutor(
        6,
        initializer=lambda: spark._jvm.SparkSession.setActiveSession(
            spark._jsparkSession
        ),
    )

    def run_cases(request: pytest.FixtureRequest, check: Callable[..., None]) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    yield run_cases
    pool.shutdown(cancel_futures=True)
