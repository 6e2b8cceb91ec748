"""Lightweight metadata operations on the Hadoop file system configured for Spark."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        root = self._hadoop_path(path)
        self._system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(root).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._child(name))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._child(subfolder))
            if self.exists(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def files(
        self, prefix: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, int]]:
        """Yield the name and size of each file, including files in subfolders if `recursive` is set."""
        for entry in self._unfiltered().listStatus(self._child(prefix)):
            name = prefix + entry.getPath().getName()
            if entry.isFile():
                yield name, entry.getLen()
            elif recursive:
                yield from self.files(f"{name}/", recursive)

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file to the target folder, failing if the destination file already exists."""
        src = self._unfiltered().open(self._child(name))
        dst = target._system.create(target._child(new_name), False)
        self._hadoop.io.IOUtils.copyBytes(src, dst, self._system.getConf(), True)

    def _unfiltered(self):
        """Return the file system, bypassing the local checksum layer, which hides some names and rejects others."""
        return (
            self._system.getRawFileSystem()
            if self.path.startswith("file:")
            else self._system
        )

    def last_number(self, pattern: str) -> int:
        """Return the highest `n` for which the entry `pattern.format(n)` exists, or 0 if there is none.

        Entries are numbered consecutively from 1, so binary search avoids listing an ever-growing folder.
        """

        def is_missing(number: int) -> bool:
            return not self.exists(pattern.format(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job.")
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under `parent`. It holds no other data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, name: str = "") -> None:
        self._system.delete(self._child(name), True)
