"""Directory operations on any file system Spark supports: HDFS, an object store or a mounted disk."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path together with its Hadoop file system. The path need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._handle = self._files.makeQualified(hadoop_path)
        self.path: str = self._handle.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self._handle.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def byte_count(self) -> int:
        return self._files.getContentSummary(self._handle).getLength()

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )

    def sizes(self) -> dict[str, int | None]:
        """Map each entry name to its size in bytes, or to ``None`` for subfolders."""
        statuses = self._files.listStatus(self._handle)
        return {
            status.getPath().getName(): (
                None if status.isDirectory() else status.getLen()
            )
            for status in statuses
        }

    def create(self) -> None:
        self._files.mkdirs(self._handle)

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not exist, creating parent folders as needed."""
        target.parent.create()
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. The library only deletes folders that it created during the same run."""
        self._files.delete(self._handle, True)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a randomly named temporary subfolder and delete it on exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.create()
        try:
            yield child
        finally:
            child.remove()

    @contextmanager
    def staged(self) -> Iterator["Folder"]:
        """Yield a staging path that is renamed to this path on success and cleaned up on failure."""
        with self.parent.temporary_child("_staging") as staging:
            yield staging / "new"
            (staging / "new").move_to(self)
