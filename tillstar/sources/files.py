"""Basic file operations for any Hadoop-compatible file system available to the session."""

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from tillstar.operators.frames import checksum


@dataclass(frozen=True)
class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        """The Hadoop ``Path`` for this location."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` for this location."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> "Location":
        """Return the fully qualified location, with scheme and absolute path."""
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self.file_system.getFileStatus(self.hadoop_path).isDirectory()

    def names(self) -> list[str]:
        """List the names of the files and subdirectories in this directory."""
        statuses = self.file_system.listStatus(self.hadoop_path)
        return [status.getPath().getName() for status in statuses]

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def fingerprint(self) -> str:
        """Checksum the paths, sizes and modification times of all data files, recursively."""
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        return checksum(files.select("path", "length", "modificationTime"))

    def write_json(self, content: dict) -> None:
        """Write a small JSON object to this path, overwriting any existing file."""
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Read a JSON object, returning ``{}`` if the file is missing, truncated or malformed."""
        if not self.exists():
            return {}
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return {}
        finally:
            stream.close()
