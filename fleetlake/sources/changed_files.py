"""Streaming source for file changes in a folder. Spark's built-in file source never reprocesses a file."""

from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from fleetlake.session import clone_session
from fleetlake.sources import task_files
from fleetlake.sources.files import SharedPath

FILES_PER_PARTITION = 10_000


class _ChangedFilesStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets hold each file's size and mtime, so an unchanged folder triggers no micro-batch."""

    def __init__(self, root: str) -> None:
        self.root = root

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        file_system, folder = task_files.resolve_filesystem(self.root)
        file_infos = file_system.get_file_info(FileSelector(folder, recursive=True))
        files = {
            file.path.removeprefix(f"{folder}/"): file
            for file in file_infos
            if file.is_file
        }
        visible_paths = sorted(
            path
            for path in files
            if not any(name.startswith(("_", ".")) for name in path.split("/"))
        )
        return {
            path: {"length": files[path].size, "changed_ns": files[path].mtime_ns}
            for path in visible_paths
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        changes = [
            (path, metadata["length"])
            for path, metadata in end.items()
            if metadata != start.get(path)
        ]
        changes += [(path, 0) for path in start if path not in end]
        num_partitions = 1 + len(changes) // FILES_PER_PARTITION
        return [
            InputPartition(changes[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            (path, f"{self.root}/{quote(path)}", length)
            for path, length in partition.value
        )


class ChangedFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "changed_files"

    def schema(self) -> str:
        return "path string, uri string, length bigint"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ChangedFilesStreamReader(self.options["root"])


def changed_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the `path` relative to `root`, the `uri` and the `length` of each created, modified or deleted file.

    Deleted files have length 0. Files and folders whose names begin with a dot or an underscore are ignored.
    """
    # This setting lets an availableNow run reach the latest offset even if it must first replay an uncommitted batch.
    session = clone_session(
        spark, {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}
    )
    session.dataSource.register(ChangedFilesDataSource)
    return session.readStream.load(
        format=ChangedFilesDataSource.name(),
        root=task_files.to_qualified_uri(SharedPath(spark, root)),
    )
