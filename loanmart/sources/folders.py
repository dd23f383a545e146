"""Directory and small text file operations on any file system that Spark supports."""

import json
import logging
from functools import cached_property

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Folder:
    """A directory on HDFS, an object store or local disk, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._is_temporary = False
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        return self._locate().getFileSystem(hadoop_conf)

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._locate(pattern)) or []

    def exists(self) -> bool:
        return self._file_system.exists(self._locate())

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the `<column>=<value>` partition directories, sorted as strings."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._locate())
        name_parts = [entry.getPath().getName().partition("=") for entry in entries]
        return sorted(value for key, _, value in name_parts if key == column)

    def holds(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the files under the folder that match a glob pattern."""
        return [file.getPath().getName() for file in self._matches(pattern)]

    def byte_count(self, pattern: str) -> int:
        """Return the total size of the files under the folder that match a glob pattern."""
        return sum(file.getLen() for file in self._matches(pattern))

    def read_text(self, name: str) -> str | None:
        """Read a small text file under the folder, or return None if it does not exist."""
        file_path = self._locate(name)
        if not self._file_system.exists(file_path):
            return None
        stream = self._file_system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> dict | None:
        """Parse a small JSON file, or return None if it is missing or partially written."""
        try:
            return json.loads(self.read_text(name) or "null")
        except json.JSONDecodeError:
            log.warning("%s/%s is half-written", self.path, name)
            return None

    def write_text(self, name: str, text: str, replace: bool = False) -> None:
        """Write a small text file under the folder. Fail if it exists, unless `replace` is set."""
        stream = self._file_system.create(self._locate(name), replace)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy(self, name: str, new_name: str) -> None:
        """Copy a small file within the folder."""
        fs = self._file_system
        source = self._locate(name)
        target = self._locate(new_name)
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(fs, source, fs, target, False, False, fs.getConf())

    def move(self, name: str, new_name: str) -> None:
        """Move a file within the folder."""
        self._file_system.mkdirs(self._locate(new_name).getParent())
        if not self._file_system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def create_temporary(self, outlive_a_stop: bool = False) -> None:
        """Create the folder, which must not exist. By default it is deleted on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._locate())
        if not outlive_a_stop:
            self._file_system.deleteOnExit(self._locate())
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete the folder immediately. It must have been created by this instance."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} was not created as a temporary folder")
        self._file_system.delete(self._locate(), True)
        self._file_system.cancelDeleteOnExit(self._locate())
