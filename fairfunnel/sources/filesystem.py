"""Path operations on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, with the Hadoop FileSystem operations that the DataFrame API does not offer."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self.spark = spark
        self._text = str(path).rstrip("/")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def make_private_folder(self) -> Location:
        """Create a directory with owner-only access, if the file system supports permissions."""
        owner_only = getattr(
            self.spark._jvm, "org.apache.hadoop.fs.permission.FsPermission"
        )("700")
        self.make_folder().file_system.setPermission(self.hadoop_path, owner_only)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        self.write_bytes(text.encode(), overwrite)

    def write_bytes(self, content: bytes, overwrite: bool = False) -> None:
        """Write ``content`` to this file. Raise if the file already exists, unless ``overwrite`` is set."""
        stream = self.file_system.create(self.hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the running job."""
        self.file_system.delete(self.hadoop_path, True)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Raise if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")
