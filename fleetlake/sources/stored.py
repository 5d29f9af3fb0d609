"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a job that fails midway loses the table, and a job cannot read the
table that it overwrites. Here each write goes to a new folder and is committed by a small version file, written
last, that lists the folders making up the table:

    <table>/data/write=<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/<number>.json

Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.sources.files import SharedPath
from fleetlake.sources.tables import literal_table
from fleetlake.sources.workspace import estimated_bytes

log = logging.getLogger(__name__)

# Predicate on a partition path, such as 'day=2025-04-01'.
PartitionFilter = Callable[[str], bool]

MAX_WRITES_PER_PARTITION = 32
# Maximum number of salt buckets per partition on write. Adaptive execution splits oversized buckets further.
MAX_LANES = 8
BYTES_PER_LANE = 1 << 20


def every_partition(partition: str) -> bool:
    return True


def _partition_name(folder: str) -> str:
    return folder.partition("/")[2]


class StoredTable:
    """A Parquet table in which every change is committed atomically."""

    def __init__(
        self,
        root: SharedPath,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Open the table at `root`, which need not exist yet. An existing table keeps its partitioning."""
        versions = (root / "versions").children()
        self._version = (
            json.loads((root / "versions" / versions[-1]).read_text())
            if versions
            else {}
        )
        self.root = root
        self.partition_by = self._version.get("partition_by", list(partition_by))
        self.sort_by = list(sort_by)
        self._own_paths: set[str] = set()

    def exists(self) -> bool:
        return bool(self._version)

    @property
    def folders(self) -> list[str]:
        """The folders under `data` that the current version references."""
        return self._version.get("folders", [])

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return StructType.fromJson(self._version["schema"])

    @property
    def partitions(self) -> set[str]:
        return set(map(_partition_name, self.folders))

    @property
    def batch_id(self) -> int | None:
        """The last micro-batch id that was committed together with its rows."""
        return self._version.get("batch_id")

    def read(self, partition_filter: PartitionFilter = every_partition) -> DataFrame:
        return self._scan(
            [
                folder
                for folder in self.folders
                if partition_filter(_partition_name(folder))
            ],
            self.schema,
        )

    def replace(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter = every_partition,
        verify: Callable[[DataFrame], None] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions matching `partition_filter` with `df`.

        `verify` is called with the rows read back from the new files; if it raises, the table is left unchanged.
        """
        new_folders = self._write(df)
        if verify:
            verify(self._scan(new_folders, df.schema))
        retained_folders = [
            folder
            for folder in self.folders
            if not partition_filter(_partition_name(folder))
        ]
        self._commit(retained_folders + new_folders, df.schema, batch_id)

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the schema of `like` if the table does not exist."""
        if not self.exists():
            self._commit([], like.schema)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.replace(df, lambda partition: False, batch_id=batch_id)

    def append_new(
        self,
        df: DataFrame,
        key: Sequence[str],
        partition_filter: PartitionFilter = every_partition,
    ) -> None:
        """Append only rows whose key is not already in the matching partitions, making the load idempotent."""
        self.append(
            df.join(self.read(partition_filter), list(key), "left_anti")[df.columns]
            if self.folders
            else df
        )

    def drop(self, partition_filter: PartitionFilter) -> None:
        """Drop the matching partitions as a metadata-only operation."""
        retained_folders = [
            folder
            for folder in self.folders
            if not partition_filter(_partition_name(folder))
        ]
        if retained_folders != self.folders:
            self._commit(retained_folders, self.schema)

    def crowded_partitions(self, max_writes: int) -> set[str]:
        """Return the partitions that are fragmented across more than `max_writes` writes."""
        write_counts = Counter(map(_partition_name, self.folders))
        return {
            partition for partition, count in write_counts.items() if count > max_writes
        }

    def compact(self, max_writes: int = MAX_WRITES_PER_PARTITION) -> None:
        """Compact partitions that repeated appends have fragmented into small files."""
        if fragmented_partitions := self.crowded_partitions(max_writes):
            self.replace(
                self.read(fragmented_partitions.__contains__),
                fragmented_partitions.__contains__,
            )

    def release_superseded(self) -> None:
        """Delete files written by this instance that the current version no longer references.

        Files from other runs are untouched. A reader still scanning an older version may fail and must retry.
        """
        referenced_paths = {self._version_file(self._version)} | {
            f"data/{folder}" for folder in self.folders
        }
        referenced_paths |= {
            f"data/{folder.partition('/')[0]}" for folder in self.folders
        }
        for relative_path in self._own_paths - referenced_paths:
            path = self.root / relative_path
            path.file_system.delete(path.hadoop_path, True)
        self._own_paths &= referenced_paths

    def superseded(self) -> list[str]:
        """List unreferenced data folders from all runs. They can be deleted while no job is writing to the table."""
        data_dir = self.root / "data"
        return [
            str(data_dir / folder)
            for folder in sorted(
                set(self._leaves(data_dir.children())) - set(self.folders)
            )
        ]

    def _leaves(self, write_folders: list[str]) -> list[str]:
        """List the leaf folders that contain the data files of the given writes."""
        folders = write_folders
        for _ in self.partition_by:
            folders = [
                f"{folder}/{child}"
                for folder in folders
                for child in (self.root / "data" / folder).children()
            ]
        return folders

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Repartition with a salt so that small partitions get one file and large ones are written in parallel."""
        num_buckets = min(1 + estimated_bytes(df) // BYTES_PER_LANE, MAX_LANES)
        salted = df.withColumn(
            "_lane", F.pmod(F.xxhash64(*(self.sort_by or df.columns[:1])), num_buckets)
        )
        shuffle_keys = [*self.partition_by, "_lane"]
        if num_buckets < MAX_LANES:
            # File creation dominates the cost here, so use all cores instead of coalescing into a single task.
            return salted.repartition(
                df.sparkSession.sparkContext.defaultParallelism, *shuffle_keys
            ).drop("_lane")
        return salted.hint("rebalance", *shuffle_keys).drop("_lane")

    def _write(self, df: DataFrame) -> list[str]:
        if self.partition_by:
            df = self._distribute(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        write_folder = f"write=w{uuid.uuid4().hex}"
        df.write.partitionBy(*self.partition_by).parquet(
            str(self.root / "data" / write_folder)
        )
        folders = self._leaves([write_folder])
        self._own_paths.update(f"data/{folder}" for folder in (write_folder, *folders))
        return folders

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return literal_table(self.root.spark, [], schema).limit(0)
        reader = self.root.spark.read.schema(schema).option(
            "basePath", f"{self.root}/data"
        )
        return reader.parquet(*[f"{self.root}/data/{folder}" for folder in folders]).to(
            schema.toNullable()
        )

    def _commit(
        self, folders: list[str], schema: StructType, batch_id: int | None = None
    ) -> None:
        version = {
            "number": self._version.get("number", 0) + 1,
            "batch_id": self.batch_id if batch_id is None else batch_id,
            "partition_by": self.partition_by,
            "folders": folders,
            "schema": schema.jsonValue(),
        }
        (self.root / self._version_file(version)).publish_text(json.dumps(version))
        self._own_paths.add(self._version_file(version))
        self._version = version
        log.info("%s is at version %d", self.root, version["number"])

    @staticmethod
    def _version_file(version: dict) -> str:
        return f"versions/{version.get('number', 0):012}.json"


class ControlTable:
    """A small key-value table that persists job state."""

    def __init__(self, root: SharedPath) -> None:
        self.table = StoredTable(root)
        self.values: dict[str, str] = (
            dict(self.table.read().collect()) if self.table.exists() else {}
        )

    def upsert(self, **values: object) -> None:
        merged = self.values | {key: str(value) for key, value in values.items()}
        if merged != self.values:
            self.table.replace(
                literal_table(
                    self.table.root.spark, merged.items(), "key string, value string"
                )
            )
            self.values = merged
