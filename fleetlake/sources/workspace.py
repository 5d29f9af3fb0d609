"""Locations for job output and intermediate results, always on storage that survives executor loss."""

import posixpath
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.files import SharedPath

# Small row groups limit writer memory usage and allow fine-grained input splits.
INTERMEDIATE_PARQUET = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fleetlake-")
    if posixpath.normpath(urlparse(folder).path or "/") not in (
        sc.getCheckpointDir() or ""
    ):
        sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, out_dir: str | None, prefix: str) -> SharedPath:
    """Return a job's output folder: `out_dir` if given, so reruns resume from its state, or a new unique folder."""
    return SharedPath(
        spark,
        out_dir or f"{shared_folder(spark)}/fleetlake/{prefix}-{uuid.uuid4().hex}",
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_reread(rows: DataFrame, folder: SharedPath) -> DataFrame:
    """Like `materialize`, but for large data: Parquet adds compression, column pruning and predicate pushdown."""
    rows.write.options(**INTERMEDIATE_PARQUET).parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


class Scratch:
    """A temporary folder for one computation's intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = output_folder(spark, None, prefix)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def new_folder(self) -> SharedPath:
        return self._folder / uuid.uuid4().hex

    def store(self, rows: DataFrame) -> DataFrame:
        return write_and_reread(rows, self.new_folder())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_evidently_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Like `is_evidently_small`, but by what is read. Spark estimates a join as the product of its sides."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return (
        input_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
