"""File and directory operations on any Spark-supported storage, using the Hadoop FileSystem API."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_MAX_BYTES_PER_BATCH = 64 << 30


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in size-limited micro-batches."""
    return spark.readStream.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)


class FileStore:
    """A wrapper around the file system at `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, skipping hidden ones such as markers and checksums."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under `directory`."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()


class ManagedFolder(FileStore):
    """A uniquely named directory created by this run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(self.path)

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path(self.path))
