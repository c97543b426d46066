"""Sheets: ordered tables of strings, stored as UTF-8 CSV that a spreadsheet can import."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators.numbering import number_rows
from chipledger.schemas import TEXT, struct

# Standard CSV that preserves values exactly. Spark's defaults trim whitespace, escape with
# backslashes, drop NULs near quotes, and auto-detect the line ending, even from inside a value.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}


def write_sheet(df: DataFrame, path: str, *, header: bool = True) -> None:
    """Write CSV to a new folder with every value quoted, so that ``007`` remains a string.

    If ``df`` is sorted, reading the files in name order preserves its row order. To replace an
    existing sheet, write to a staging path from :func:`chipledger.sources.editions.publishing`.
    """
    df.write.options(**CSV_OPTIONS, header=header, quoteAll=True).csv(path)


def read_sheet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a sheet without type inference. Empty cells are read as empty strings, never null.

    Args:
        columns: Column names for a sheet without a header. If omitted, the header is used.
    """
    raw_df = _read_csv(spark, path, columns)
    return raw_df.select(_fill_nulls(raw_df.columns))


def read_numbered_sheet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    first_row: int = 2,
) -> DataFrame:
    """Like :func:`read_sheet`, but add a ``sheet_row`` number. Row 1 is reserved for the header."""
    raw_df = _read_csv(spark, path, columns)
    indexed_df = raw_df.select(
        F.col("_metadata.file_name").alias("_file"),
        # Multi-line CSV files are not splittable, so the ID increases within each file.
        F.monotonically_increasing_id().alias("_line"),
        *_fill_nulls(raw_df.columns),
    )
    numbered_df = number_rows(
        indexed_df, ["_file", "_line"], "sheet_row", start=first_row
    )
    return numbered_df.select("sheet_row", *map(_quote_identifier, raw_df.columns))


def _read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None
) -> DataFrame:
    schema = None if columns is None else struct(**dict.fromkeys(columns, TEXT))
    return spark.read.options(**CSV_OPTIONS).csv(path, schema, header=columns is None)


def _fill_nulls(columns: Sequence[str]) -> list[Column]:
    return [
        F.coalesce(_quote_identifier(name), F.lit("")).alias(name) for name in columns
    ]


def _quote_identifier(name: str) -> str:
    """Quote a column name so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
