"""File and directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Storage:
    spark: SparkSession

    def exists(self, location: str) -> bool:
        file_system, path = self._locate(location)
        return file_system.exists(path)

    def matching(self, pattern: str) -> Iterator[str]:
        """Yield the paths that match a glob pattern, in descending order."""
        file_system, path = self._locate(pattern)
        for status in reversed(file_system.globStatus(path) or []):
            yield status.getPath().toString()

    def make_folder(self, location: str) -> None:
        file_system, path = self._locate(location)
        file_system.mkdirs(path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        file_system, path = self._locate(target)
        file_system.mkdirs(path.getParent())
        if file_system.exists(path) or not file_system.rename(
            self._locate(source)[1], path
        ):
            raise OSError(f"{source} could not be moved to {target}.")

    def discard(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories created by this run."""
        file_system, path = self._locate(directory)
        file_system.delete(path, True)

    def read_text(self, location: str) -> str:
        file_system, path = self._locate(location)
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_location = f"{location}.{uuid.uuid4().hex}"
        file_system, path = self._locate(temp_location)
        stream = file_system.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_location, location)

    def _locate(self, location: str) -> tuple:
        context = self.spark.sparkContext
        path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path
