"""File utilities and a JSON commit log for any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source_file: str, target_folder: str) -> None:
    """Move a file into a folder. Does nothing if the target file already exists, so retries are safe."""
    file_system, source = hadoop_path(spark, source_file)
    _, target = hadoop_path(spark, f"{target_folder}/{source.getName()}")
    if not file_system.exists(target):
        file_system.mkdirs(target.getParent())
        if not file_system.rename(source, target):
            raise OSError(f"{source_file} could not be moved to {target_folder}")


def list_folders_containing(
    spark: SparkSession, root: str, entry_name: str
) -> list[str]:
    """List the names of the immediate subfolders of `root` that contain a file or folder named `entry_name`."""
    file_system, pattern = hadoop_path(spark, f"{root}/*/{entry_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or ()
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including its scheme."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


@dataclass(frozen=True)
class CommitLog:
    """A durable log of a job's planned or completed work, stored as a folder of named JSON entries."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self._file(name))

    def names(self) -> list[str]:
        """Return all entry names in sorted order."""
        file_system, path = hadoop_path(self.spark, self.folder)
        if not file_system.exists(path):
            return []
        files = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(
            unquote(file.removesuffix(".json"))
            for file in files
            if file.endswith(".json")
        )

    def read(self, name: str) -> Any:
        """Read and deserialize an entry."""
        file_system, path = hadoop_path(self.spark, self._file(name))
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def latest(self) -> Any:
        """Read the last entry in name order, or return None if the log is empty."""
        names = self.names()
        return self.read(names[-1]) if names else None

    def record(self, name: str, content: Any = True) -> None:
        """Add an entry atomically by writing a temporary file and renaming it."""
        file_system, path = hadoop_path(self.spark, self._file(name))
        _, temp_path = hadoop_path(
            self.spark, f"{self.folder}/{uuid.uuid4().hex}.draft"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.folder} already has an entry {name}")

    def _file(self, name: str) -> str:
        return f"{self.folder}/{quote(name, safe='')}.json"
