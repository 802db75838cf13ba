"""Lightweight metadata operations on any file system that Spark can read."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._system.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def change_suffix(
        self, directory: str, old_suffix: str, new_suffix: str, prefix: str = ""
    ) -> None:
        """Replace the suffix of matching file names and prepend ``prefix``. Not recursive."""
        for entry in self._system.listStatus(self._path(directory)):
            path = entry.getPath()
            if (name := path.getName()).endswith(old_suffix):
                new_path = self._path(
                    path.getParent(),
                    prefix + name.removesuffix(old_suffix) + new_suffix,
                )
                if not self._system.rename(path, new_path):
                    raise OSError(f"could not rename {name} in {directory}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small file, failing if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)


class ManagedDirectory(HadoopFileSystem):
    """A uniquely named directory, created on construction and removable only by this instance."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = prefix + uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._own = self._path(self.path)
        self._system.mkdirs(self._own)

    def remove(self) -> None:
        """Recursively delete the directory that this instance created."""
        self._system.delete(self._own, True)
        self._system.cancelDeleteOnExit(self._own)


class TempDirectory(ManagedDirectory):
    """A directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "temporary-")
        self._system.deleteOnExit(self._own)


def count_parquet_rows(spark: SparkSession, uris: Iterable[str]) -> int:
    """Count rows using Parquet footer metadata. Zero-byte files are skipped, as in Spark."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = jvm.org.apache.hadoop.fs.Path
    parquet = jvm.org.apache.parquet
    options = parquet.HadoopReadOptions.builder(hadoop_conf).build()
    row_count = 0
    for uri in map(jvm.java.net.URI, uris):
        file = parquet.hadoop.util.HadoopInputFile.fromPath(path_cls(uri), hadoop_conf)
        if file.getLength():
            with closing(
                parquet.hadoop.ParquetFileReader.open(file, options)
            ) as reader:
                row_count += reader.getRecordCount()
    return row_count
