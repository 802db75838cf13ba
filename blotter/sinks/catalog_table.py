"""Spark catalog tables with atomic writes.

The catalog cannot atomically swap or append to tables, but it can atomically alter a view. Each
write therefore creates its own managed table, a *part*, and readers query a view over the current
parts. A failure at any point leaves either the old view or the new one.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.columns import quoted
from blotter.sinks.tables import Store, Table, align_to_schema, new_load_id
from blotter.workspace import new_folder_path

MAX_PARTS = 32

# Parts created by the current run. Only these are ever dropped.
_current_run_parts: set[str] = set()


@dataclass(frozen=True)
class CatalogTable(Table):
    """A view over part tables in the session's default format. Assumes a single writer.

    Superseded parts from the current run are dropped; :meth:`unused_parts` lists the rest. A
    regular table with the same name can be read but is never modified.
    """

    spark: SparkSession
    database: str
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._identifier(self.name))

    def read(self) -> DataFrame:
        return self.spark.table(self._identifier(self.name))

    def load_id(self) -> str:
        return "".join(re.findall(r"/\* load (\w+) \*/", self._definition())[:1])

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[Callable[[str], None]]:
        old_parts = self._parts()
        new_part = self._write(df)
        yield lambda load_id: self._publish(old_parts, [new_part], load_id)

    def append(self, df: DataFrame) -> None:
        old_parts = self._parts()
        parts = [
            *old_parts,
            self._write(align_to_schema(df, self.read().schema) if old_parts else df),
        ]
        self._publish(old_parts, parts, new_load_id())
        if len(parts) > MAX_PARTS:
            compacted_part = self._write(
                self.spark.sql(self._union(parts[1:], load_id=""))
            )
            self._publish(parts, [parts[0], compacted_part], self.load_id())

    def unused_parts(self) -> list[str]:
        """List the parts left by superseded or incomplete writes, for a retention job to drop."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        all_parts = {
            row.tableName for row in tables if self._part_name.fullmatch(row.tableName)
        }
        return sorted(all_parts - set(self._parts()))

    @property
    def _part_name(self) -> re.Pattern:
        return re.compile(rf"{re.escape(self.name.lower())}_part_[0-9a-f]{{32}}")

    def _definition(self) -> str:
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self._identifier(self.name)}"
        ).collect()
        return "".join(row.data_type for row in metadata if row.col_name == "View Text")

    def _parts(self) -> list[str]:
        if not self.exists():
            return []
        if parts := self._part_name.findall(self._definition()):
            return parts
        raise ValueError(
            f"{self.name} cannot be changed in one commit; rename it and load anew"
        )

    def _write(self, df: DataFrame) -> str:
        part = f"{self.name.lower()}_part_{uuid.uuid4().hex}"
        df.write.saveAsTable(self._identifier(part))
        _current_run_parts.add(part)
        return part

    def _publish(
        self, old_parts: Sequence[str], new_parts: Sequence[str], load_id: str
    ) -> None:
        # CREATE OR REPLACE would drop the view first.
        command = "ALTER" if old_parts else "CREATE"
        query = self._union(new_parts, load_id)
        self.spark.sql(f"{command} VIEW {self._identifier(self.name)} AS {query}")
        for part in _current_run_parts.intersection(old_parts).difference(new_parts):
            self.spark.sql(f"DROP TABLE {self._identifier(part)}")
            _current_run_parts.remove(part)

    def _union(self, parts: Sequence[str], load_id: str) -> str:
        """Build the view's SQL, with the load ID in a comment so that both change atomically."""
        selects = (
            f"SELECT /* load {load_id} */ * FROM {self._identifier(part)}"
            for part in parts
        )
        return " UNION ALL ".join(selects)

    def _identifier(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"


@dataclass(frozen=True)
class CatalogStore(Store):
    """A store backed by an existing database in the Spark catalog."""

    spark: SparkSession
    database: str = "default"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "CatalogStore":
        """Create an empty database located in the cluster's shared folder."""
        database = f"{label}_{uuid.uuid4().hex}"
        folder = new_folder_path(spark, label)
        spark.sql(
            f"CREATE DATABASE {quoted(database)} LOCATION {{folder}}", folder=folder
        )
        return cls(spark, database)

    def table(self, name: str) -> CatalogTable:
        """Return a handle to the named table, which may not exist yet."""
        return CatalogTable(self.spark, self.database, name)
