"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop ``FileSystem`` for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder doesn't exist."""
        if not self._system.exists(self._location):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self._system.exists(self._hadoop_path(self._location, name))

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._system.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._location, f"_draft-{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._location, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def change_suffix(self, old: str, new: str) -> None:
        """Rename Spark's output files so that their extension matches their actual format."""
        for name in self.names():
            self._rename(
                f"{self.path}/{name}", f"{self.path}/{name.removesuffix(old)}{new}"
            )

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not exist yet."""
        self._rename(self.path, path)

    def _rename(self, source: str, target: str) -> None:
        if not self._system.rename(
            self._hadoop_path(source), self._hadoop_path(target)
        ):
            raise OSError(f"Cannot rename {source} to {target}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted on JVM exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/pactline-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
