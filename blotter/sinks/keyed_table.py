"""Merge-on-read upserts and deletes for file tables, at a cost proportional to the change size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.versions import get_latest_per_key
from blotter.sinks.file_table import FileTable


@dataclass(frozen=True)
class KeyedTable:
    """A table that exposes the latest row by ``order`` for each non-null key.

    Changes are appended and merged with the base data on read, so a small batch never rewrites a
    large table. Upserts are idempotent and may arrive out of order. A row whose ``deleted`` column
    is true is a tombstone: it hides its key and is retained so that an older row cannot restore it.

    ``index`` defines derived integer columns stored with each row. Rows are clustered by the first,
    so a read that filters on them skips most of the table.
    """

    files: FileTable
    keys: Sequence[str]
    order: Sequence[str]
    deleted: str | None = None
    max_change_folders: int = 16
    index: Mapping[str, Column] = field(default_factory=dict)

    def create_if_absent(self, df: DataFrame) -> "KeyedTable":
        """Create the table if it does not exist. ``df`` must have one row per key."""
        if not self.files.exists():
            self.files.create(self._laid_out(df, as_bulk=True))
        return self

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``where`` is applied at scan time, before merging. If it matches a row, it must also match
        all later rows with the same key.
        """
        df = self.read_with_deleted(where)
        return df.where(~F.col(self.deleted)).drop(self.deleted) if self.deleted else df

    def read_with_deleted(self, where: Column | None = None) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        base_folder, *change_folders = self.files.version().folders
        base_df = self.files.read([base_folder], where).drop(*self.index)
        if not change_folders:
            return base_df
        changes_df = self.files.read(change_folders, where).drop(*self.index)
        latest_df = self._last(changes_df) if len(change_folders) > 1 else changes_df

        # Keep the base data on the probe side so it is not shuffled while the changes are small.
        old = base_df.alias("old")
        new = latest_df.alias("new")
        key_conditions = [
            F.col(f"old.{key}") == F.col(f"new.{key}") for key in self.keys
        ]
        old_order, new_order = (
            F.struct(*(f"{s}.{c}" for c in self.order)) for s in ("old", "new")
        )
        unchanged_df = old.join(
            new, [*key_conditions, new_order >= old_order], "left_anti"
        )
        newer_base_df = old.join(
            new, [*key_conditions, new_order < old_order], "left_semi"
        )
        return unchanged_df.unionByName(
            latest_df.join(newer_base_df, list(self.keys), "left_anti")
        )

    def upsert(self, changes_df: DataFrame, batch_id: int = -1) -> None:
        """Apply changes atomically, creating the table if it does not exist."""
        self.files.append(self._laid_out(self._last(changes_df)), batch_id)
        base_folder, *change_folders = self.files.version().folders
        if len(change_folders) < self.max_change_folders:
            return
        if 4 * self.files.size(change_folders) >= self.files.size([base_folder]):
            self.compact()
        else:
            compacted_df = self._last(self.files.read(change_folders))
            self.files.overwrite(self._laid_out(compacted_df), keep=[base_folder])

    def compact(self) -> None:
        """Merge all changes into the base data so that reads become a plain scan."""
        self.files.overwrite(self._laid_out(self.read_with_deleted(), as_bulk=True))

    def _last(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.order)

    def _laid_out(self, df: DataFrame, as_bulk: bool = False) -> DataFrame:
        if not self.index:
            return df
        df = df.withColumns(dict(self.index))
        sort_cols = [*self.index, *self.keys]
        return (
            df.repartitionByRange(*sort_cols) if as_bulk else df
        ).sortWithinPartitions(*sort_cols)
