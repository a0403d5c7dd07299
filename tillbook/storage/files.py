"""File system operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._new_path(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._new_path(self.hadoop_path, name)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def contains(self, name: str) -> bool:
        return self.file_system.exists(self._child(name))

    def folders(self, relative_path: str = ".") -> list[str]:
        """Return the sorted names of the non-hidden folders directly under ``relative_path``."""
        if not self.contains(relative_path):
            return []
        entries = self.file_system.listStatus(self._child(relative_path))
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def remove(self, name: str) -> None:
        self.file_system.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self.file_system.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(
                f"{self._child(name).toString()} was written by another run"
            )
