"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import re
import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. Methods take names relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def pattern(self, name: str) -> str:
        """Return the entry's path with glob characters in the folder path escaped, so readers treat them literally."""
        return re.sub(r"[\[\]{}*?]", r"\\\g<0>", self.path) + f"/{name}"

    def uri(self, name: str) -> str:
        """Return the entry's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._at(name)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def modified_at(self, name: str) -> int:
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._hadoop_path(self.pattern(pattern)))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot move {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class ScratchFolder(HadoopFolder):
    """A uniquely named temporary folder, deleted on `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/brinkwatch-{uuid.uuid4().hex}")
        self._own = self._hadoop_path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._own)
        self._fs.delete(self._own, True)
