"""Write headerless CSV that round-trips and is compatible with other tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorebook.operators.columns import serialize_maps_to_json
from scorebook.sinks.warehouse import validate_table_name
from scorebook.storage import require_replaceable

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at ``path`` and return a DataFrame that reads it with the same schema.

    Maps are serialized as JSON strings. Nulls and empty strings are both read back as null.
    """
    require_replaceable(df.sparkSession, path)
    serialize_maps_to_json(df).write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    return _read_back(df, path)


@dataclass(frozen=True)
class CsvSink:
    """A sink that writes each table as CSV to a subdirectory named after it."""

    folder: str

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        return write_csv(df, f"{self.folder}/{validate_table_name(name)}")

    def reopen(self, name: str, df: DataFrame) -> DataFrame:
        """Read a table that was previously published from ``df``."""
        return _read_back(df, f"{self.folder}/{validate_table_name(name)}")


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.options(**_CSV_OPTIONS).csv(
        path, serialize_maps_to_json(df).schema, multiLine=True
    )
