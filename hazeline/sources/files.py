"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

Kind = TypeVar("Kind", bound="Location")


class Location:
    """A file or directory on a Hadoop file system. ``location / "name"`` returns a child location."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = self._hadoop.Path(str(path))
        self._fs = hadoop_path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._entry(name, Location)

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def entries(self) -> list[str]:
        """List entry names, excluding the hidden ones that Spark ignores. Empty if the directory doesn't exist."""
        names = (status.getPath().getName() for status in self._listing())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolders(self) -> list[str]:
        """List subdirectory names, including hidden ones."""
        return sorted(
            status.getPath().getName()
            for status in self._listing()
            if status.isDirectory()
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus((self / pattern)._path) or []
        ]

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file via a temporary file and a rename, so readers never see a partial write."""
        temp_path = self._hadoop.Path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileUtil.rename(self._fs, temp_path, self._path, options)

    def move_to(self, target: Location) -> None:
        """Move a file within the same file system. The target must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}")

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subdirectory location."""
        return self._entry(f"{prefix}-{uuid4().hex}", ManagedFolder)

    def _entry(self, name: str, location_cls: type[Kind]) -> Kind:
        """Build a child location, reusing this one's file system and config because they are expensive to look up."""
        child = object.__new__(location_cls)
        vars(child).update(vars(self), _path=self._hadoop.Path(f"{self}/{name}"))
        return child

    def _listing(self) -> list:
        return list(self._fs.listStatus(self._path)) if self.exists() else []


class ManagedFolder(Location):
    """A directory that this run owns, from ``Location.new_folder``. Only these locations support deletion."""

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete ``entry``, or the whole directory if no entry is given."""
        self._fs.delete((self / entry if entry else self)._path, True)
