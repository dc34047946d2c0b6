"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def holds(self, name: str) -> bool:
        """Return whether the file or subfolder ``name`` exists."""
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List the non-hidden entries of a subfolder, sorted by name."""
        if not self.holds(name):
            return []
        names = [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self.holds(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
