"""CSV exports for bulk import into a database."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from blotter.files import ManagedDirectory
from blotter.sinks.file_table import FileTable
from blotter.sinks.tables import Shape, Table

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Export folders created by the current run, keyed by path. Only these are ever deleted.
_own_folders: dict[str, ManagedDirectory] = {}


class CsvTable(FileTable):
    """A table of UTF-8 CSV files with headers and complete rows that round-trip losslessly.

    A new export replaces earlier ones once it completes, so the ``.csv`` files under the path
    contain each row once. Old exports from the current run are deleted. Those from earlier runs are
    renamed to ``_*.superseded``, which importers and Spark ignore, and remain until
    ``unused_locations()`` is cleaned up.

    Every field is quoted so that importers preserve empty strings and carriage returns.
    """

    def shape(self) -> Shape | None:
        """Return the row and column counts. Requires a full scan, as CSV files have no footers."""
        return Table.shape(self)

    def _write(self, df: DataFrame) -> list[str]:
        folder = ManagedDirectory(self.spark, f"{self.path}/data", "write=w")
        _own_folders[folder.path] = folder
        self._writer(df).mode("append").save(folder.path)
        return [folder.name]

    def _publish(self, *args: object) -> None:
        super()._publish(*args)
        for location in self.unused_locations():
            if location in _own_folders:
                _own_folders.pop(location).remove()
            else:
                self._files.change_suffix(location, ".csv", ".superseded", prefix="_")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(**_DIALECT, quoteAll="true")

    def _reader(self) -> DataFrameReader:
        # Spark reads empty strings as null unless nullValue is a sentinel absent from the data.
        return self.spark.read.format("csv").options(
            **_DIALECT,
            multiLine="true",
            enforceSchema="false",
            nullValue=uuid.uuid4().hex,
        )
