"""Path operations on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A local or remote file or directory. Provides no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves the same on every node."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    @property
    def parent(self) -> Location:
        qualified_path = self._fs.makeQualified(self._hadoop_path)
        return Location(self.spark, qualified_path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )

    def first_file(self) -> Location | None:
        """Return the first non-empty file at or under this path, skipping entries Spark ignores."""
        if not self.is_folder():
            return self if self._size() else None
        entries = self._fs.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith((".", "_")) and (file := (self / name).first_file()):
                return file
        return None

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target.parent._hadoop_path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_end(self, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of the file."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            stream.seek(max(0, self._size() - num_bytes))
            return bytes(stream.readAllBytes())

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        with closing(self._fs.create(temp_file._hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.move_to(self)

    def _size(self) -> int:
        return self._fs.getFileStatus(self._hadoop_path).getLen()
