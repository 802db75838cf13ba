"""File-based tables with atomic writes.

Spark's built-in overwrite deletes a table before writing the new one, and its append becomes
visible file by file. Here each write goes to a new folder and is then committed by publishing a
small manifest that lists the table's current folders::

    crimes/data/write=3f2a.../part-....parquet
    crimes/versions/0000000001.json

An interrupted write leaves a folder that no manifest references, so it is never read. Nothing is
deleted, so active readers keep their snapshot; ``unused_locations`` lists what can be cleaned up
later. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from blotter.files import HadoopFileSystem, count_parquet_rows
from blotter.functions.columns import quoted
from blotter.session import temporary_settings
from blotter.sinks.tables import Shape, Store, Table, align_to_schema, new_load_id
from blotter.workspace import new_folder_path

SMALL_FOLDER_BYTES = 128 * 1024 * 1024
GATHER_EVERY_BATCHES = 64

# Above this count, footers are read in parallel. Matches Spark's parallel listing threshold.
MAX_FOOTERS_WITHOUT_JOB = 32
# Only the DataSource V2 Parquet reader can push a count down to the footers.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 means the table does not exist."""

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    last_batch: int = -1
    load_id: str = ""


class FileTable(Table):
    """A table of Parquet files under ``path``, optionally partitioned by one column.

    With ``sort_by``, files are sorted by that column to enable data skipping.

    A streaming job passes its ``batch_id`` with each write. It is committed atomically with the
    rows, so :meth:`has_batch` can detect batches that were already applied before a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._files = HadoopFileSystem(spark, path)
        self._seen = Version()

    def version(self) -> Version:
        """Return the latest committed version. Manifests are listed only until one is cached."""
        if not self._seen.number:
            latest_manifest = self._files.last_match(f"{self.path}/versions/*.json")
            self._seen = (
                self._read_manifest(latest_manifest) if latest_manifest else Version()
            )
        while self._files.exists(
            next_manifest := self._manifest(self._seen.number + 1)
        ):
            self._seen = self._read_manifest(next_manifest)
        return self._seen

    def exists(self) -> bool:
        return self.version().number > 0

    def load_id(self) -> str:
        return self.version().load_id

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed."""
        return batch_id <= self.version().last_batch

    def read(
        self, folders: Sequence[str] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to ``folders`` and filtered by ``where``."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        reader = self._reader().schema(schema)
        if any(map(_parse_partition, version.folders)):
            reader = reader.option("basePath", f"{self.path}/data")
        df = reader.load(
            self.locations(version.folders if folders is None else folders)
        )
        return (df if where is None else df.where(where)).select(
            *map(quoted, schema.names)
        )

    def shape(self) -> Shape | None:
        """Return the row and column counts, using the current version's Parquet footers."""
        if not self.exists():
            return None
        with temporary_settings(self.spark, _COUNT_FROM_FOOTERS):
            df = self.read()
            files = df._jdf.inputFiles()
            if len(files) > MAX_FOOTERS_WITHOUT_JOB:
                return Shape.of(df)
        return Shape(count_parquet_rows(self.spark, files), len(df.columns))

    def locations(self, folders: Sequence[str] | None = None) -> list[str]:
        """Return the full paths of ``folders``, defaulting to the table's current folders."""
        folders = self.version().folders if folders is None else folders
        return [f"{self.path}/data/{folder}" for folder in folders]

    def unused_locations(self) -> list[str]:
        """List the paths left by superseded or incomplete writes, for a retention job to delete."""
        used = {folder.partition("/")[0] for folder in self.version().folders}
        return self.locations(
            sorted(set(self._files.subfolders(f"{self.path}/data")) - used)
        )

    def size(self, folders: Sequence[str]) -> int:
        """Return the total size of the given folders in bytes."""
        return sum(map(self._files.size, self.locations(folders)))

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[Callable[[str], None]]:
        folders = self._write(df)
        yield lambda load_id: self._publish(self.version(), df, folders, -1, load_id)

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        current = self.version()
        df = self._aligned(df, current)
        self._publish(current, df, [*current.folders, *self._write(df)], batch_id)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, periodically compacting small folders."""
        if self.has_batch(batch_id):
            return
        self.append(df, batch_id)
        if (batch_id + 1) % GATHER_EVERY_BATCHES == 0:
            folders = set(self.version().folders)
            to_compact = {
                folder for folder in folders if self.size([folder]) < SMALL_FOLDER_BYTES
            }
            self.overwrite(
                self.read(sorted(to_compact)), keep=sorted(folders - to_compact)
            )

    def overwrite(
        self, df: DataFrame, batch_id: int = -1, keep: Sequence[str] = ()
    ) -> None:
        """Replace all rows except those in the folders listed in ``keep``."""
        self._publish(self.version(), df, [*keep, *self._write(df)], batch_id)

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        if not self.partition_by:
            raise ValueError(f"the table at {self.path} is not partitioned")
        current = self.version()
        df = self._aligned(df, current)
        new_folders = self._write(df)
        replaced = {_parse_partition(folder) for folder in new_folders}
        retained_folders = [
            f for f in current.folders if _parse_partition(f) not in replaced
        ]
        self._publish(current, df, retained_folders + new_folders)

    def _manifest(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"

    def _read_manifest(self, path: str) -> Version:
        return Version(**json.loads(self._files.read_text(path)))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _aligned(self, df: DataFrame, current: Version) -> DataFrame:
        return (
            align_to_schema(df, StructType.fromJson(current.schema))
            if current.number
            else df
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new, uncommitted location and return the folders written."""
        folder = f"write=w{uuid.uuid4().hex}"
        (location,) = self.locations([folder])
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df.hint("rebalance", self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, (self.partition_by, self.sort_by))
            )
        if not self.partition_by:
            self._writer(df).save(location)
            return [folder]
        self._writer(df).partitionBy(self.partition_by).save(location)
        return [
            f"{folder}/{partition}" for partition in self._files.subfolders(location)
        ]

    def _publish(
        self,
        current: Version,
        df: DataFrame,
        folders: Sequence[str],
        batch_id: int = -1,
        load_id: str | None = None,
    ) -> None:
        version = Version(
            current.number + 1,
            df.schema.jsonValue(),
            folders,
            max(batch_id, current.last_batch),
            new_load_id() if load_id is None else load_id,
        )
        self._files.publish_text(
            self._manifest(version.number), json.dumps(asdict(version))
        )


@dataclass(frozen=True)
class FileStore(Store):
    """A folder with one :class:`FileTable` per subfolder."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "FileStore":
        """Create an empty store in the cluster's shared folder."""
        return cls(spark, new_folder_path(spark, label))

    def table(
        self, name: str, partition_by: str | None = None, sort_by: str | None = None
    ) -> FileTable:
        """Return a handle to the named table, which may not exist yet."""
        return FileTable(self.spark, f"{self.root}/{name}", partition_by, sort_by)


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]
