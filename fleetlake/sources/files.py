"""Directory listing and small marker file I/O on the cluster's shared file system."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system that Spark can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self.spark, self.path.rpartition("/")[0])

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder. Raises if the path does not exist."""
        return self.file_system.getFileStatus(self.hadoop_path).isDirectory()

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(
            temp_path.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(self.path)
