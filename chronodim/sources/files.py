"""File utilities backed by the Hadoop FileSystem that Spark uses for a location."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, object storage or local disk, accessed with session credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._path_class(f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._path()).toString()

    def names(self, glob: str) -> list[str]:
        """Return the sorted names of directory entries that match ``glob``."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._path(glob))
        ]

    def last_name(self, glob: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        entries = self._files.globStatus(self._path(glob))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._path(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.location}")

    def make(self, name: str) -> None:
        self._files.mkdirs(self._path(name))
