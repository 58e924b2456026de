"""Read and write Parquet and CSV datasets as folders of part files, with options that let values round-trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from claimloom.functions.columns import named
from claimloom.storage.hadoop import escape_glob

# By default Spark trims values, escapes quotes with a backslash, writes an empty string as two
# quotes, truncates timestamps to milliseconds and converts a quoted CRLF to LF.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    # The reader strips this character from values that contain a quote, and defaults to NUL if it is unset.
    "charToEscapeQuoteEscaping": "\ufdd0",
    # The default name could collide with a report column; an empty name cannot.
    "columnNameOfCorruptRecord": "",
}
# Spark's CSV reader rejects records with more fields than this unless maxColumns is raised.
_MAX_COLUMNS_HEADROOM = 20_480


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Overwrite the Parquet dataset at ``path``."""
    rows.write.mode("overwrite").partitionBy(*partition_by).options(**options).parquet(
        path
    )


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Overwrite the CSV dataset at ``path``. Nulls and empty strings become empty fields; nested types become JSON."""
    serialized_df = rows.withColumns(
        {
            field.name: to_json(named(field.name))
            for field in _get_nested_fields(rows.schema)
        }
    )
    # Blank lines are skipped on read, so single-column records must be quoted.
    has_one_column = len(rows.columns) - len(partition_by) == 1
    writer = serialized_df.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(**CSV_OPTIONS, quoteAll=has_one_column, **options).csv(path)


def write_dataset(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Overwrite the dataset at ``path`` and return a DataFrame that reads it back."""
    writers = {"parquet": write_parquet, "csv": write_csv}
    if file_format not in writers:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {sorted(writers)}"
        )
    writers[file_format](rows, path, partition_by, **options)
    return read_dataset(rows.sparkSession, path, file_format, rows.schema)


def read_dataset(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    pattern: str | None = None,
) -> DataFrame:
    """Read the dataset at ``path`` with the given schema, optionally only the folders matching the glob ``pattern``."""
    nested_fields = _get_nested_fields(schema) if file_format == "csv" else []
    storage_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested_fields else field
            for field in schema
        ]
    )
    options = (
        {**CSV_READ_OPTIONS, "maxColumns": len(schema) + _MAX_COLUMNS_HEADROOM}
        if file_format == "csv"
        else {}
    )
    reader = spark.read.format(file_format).schema(storage_schema).options(**options)
    if pattern is None:
        df = reader.load(escape_glob(path))
    else:
        df = reader.option("basePath", path).load(f"{escape_glob(path)}/{pattern}")
    df = df.withColumns(
        {
            field.name: from_json(named(field.name), field.dataType)
            for field in nested_fields
        }
    )
    return df if df.columns == schema.names else df.select(*map(named, schema.names))


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
