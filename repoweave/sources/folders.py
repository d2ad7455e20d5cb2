"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against the warehouse."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        dir_path = self._hadoop_path(self.path)
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(dir_path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f"_draft-{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._entry(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
