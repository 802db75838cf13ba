"""Common sink interfaces for file, catalog and database destinations."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blotter.functions.columns import quoted


class Shape(NamedTuple):
    """Row and column counts, used to detect a completed load."""

    rows: int
    columns: int

    @classmethod
    def of(cls, df: DataFrame) -> "Shape":
        """Count the rows and columns of a DataFrame."""
        return cls(df.count(), len(df.columns))


def new_load_id() -> str:
    """Generate a unique ID for a table state."""
    return uuid.uuid4().hex


class Table(ABC):
    """A persistent table with atomic writes."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether any write to the table has been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def load_id(self) -> str:
        """Return the last committed load ID, or an empty string for an externally created table."""

    @abstractmethod
    def staged(self, df: DataFrame) -> AbstractContextManager[Callable[[str], None]]:
        """Stage ``df`` without making it visible to readers.

        Yields a callback that takes a load ID. Call it inside the ``with`` block to replace the
        table's contents with the staged rows.
        """

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and creating the table if it does not exist."""

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Raises ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError("the table already exists")
        self.overwrite(df)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the schema and rows with those of ``df``, creating the table if needed."""
        with self.staged(df) as publish:
            publish(new_load_id())

    def shape(self) -> Shape | None:
        """Return the row and column counts, or None if the table does not exist."""
        return Shape.of(self.read()) if self.exists() else None


class Store(ABC):
    """A collection of named tables."""

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""

    def replace(self, tables: Mapping[str, DataFrame], load_id: str) -> None:
        """Overwrite tables sequentially under one load ID. Database stores use one transaction."""
        for name, df in tables.items():
            with self.table(name).staged(df) as publish:
                publish(load_id)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``. Raises ``ValueError`` if names or types differ."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if dict(df.dtypes) != expected_types:
        raise ValueError(f"the table has {expected_types}, not {dict(df.dtypes)}")
    return df.select(*map(quoted, expected_types))
