"""Convert detail records between JSON strings, maps and the fixed-schema structs used in storage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chipledger.schemas import WORKLOAD_SCHEMA, NestedColumn, label_to_field_name


def record_labels(text: Column) -> Column:
    """Return the distinct top-level keys of a trimmed JSON record, or null if it is malformed.

    A valid record is exactly one complete JSON object; single quotes are allowed.
    """
    # Spark stops parsing after the first JSON value. Wrap the text in an array with a trailing
    # sentinel to force it to parse the entire string.
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_end_of_record":true}]'))
    sentinel_flags = F.from_json(wrapped, "array<struct<_end_of_record:boolean>>")[
        "_end_of_record"
    ]
    is_complete = F.array_position(sentinel_flags, True) == 2
    return F.when(is_complete, F.array_distinct(F.json_object_keys(text)))


def parse_record(text: Column, labels: Column, nested_col: NestedColumn) -> Column:
    """Parse a trimmed JSON record into its stored struct, given its :func:`record_labels`.

    Malformed JSON yields a null struct. Labels must match exactly: missing labels become null
    fields, unknown labels are dropped, and duplicate labels keep their last value.
    """
    parsed = F.from_json(text, nested_col.labelled_type).cast(nested_col.stored_type)
    return F.when(labels.isNotNull(), parsed)


def conform_record(map_col: str, nested_col: NestedColumn) -> Column:
    """Convert the label-keyed map column ``map_col`` to the stored struct, dropping unknown keys."""
    fields = (
        f"try_element_at({map_col}, '{label}') AS {label_to_field_name(label)}"
        for label in nested_col.labels
    )
    return F.expr(f"struct({', '.join(fields)})")


def unknown_labels(labels: Column, nested_col: NestedColumn) -> Column:
    """Return the ``labels`` that have no matching field in the stored struct."""
    return F.array_except(labels, F.lit(list(nested_col.labels)))


def record_to_json(nested_col: NestedColumn) -> Column:
    """Serialize a stored struct to JSON keyed by label, omitting null fields."""
    labelled = F.col(nested_col.column).cast(nested_col.labelled_type)
    return F.to_json(labelled, {"ignoreNullFields": "true"})


def non_null_field_count(nested_cols: Iterable[NestedColumn]) -> Column:
    """Count the non-null fields across the stored structs."""
    return _count_non_null(
        path for nested_col in nested_cols for path in _field_paths(nested_col)
    )


def text_value_count(nested_cols: Iterable[NestedColumn]) -> Column:
    """Count the structs' non-null strings; a workload's score and description count separately."""
    return _count_non_null(_text_paths(nested_cols))


def text_value_chars(nested_cols: Iterable[NestedColumn]) -> Column:
    """Return the total character count of all string values in the stored structs."""
    return F.length(F.concat_ws("", *_text_paths(nested_cols))).cast("long")


def _text_paths(nested_cols: Iterable[NestedColumn]) -> list[str]:
    return [
        path + leaf
        for nested_col in nested_cols
        for path in _field_paths(nested_col)
        for leaf in (
            [".score", ".description"]
            if nested_col.value_type == WORKLOAD_SCHEMA
            else [""]
        )
    ]


def _field_paths(nested_col: NestedColumn) -> list[str]:
    return [
        f"{nested_col.column}.{label_to_field_name(label)}"
        for label in nested_col.labels
    ]


def _count_non_null(paths: Iterable[str]) -> Column:
    return F.expr(" + ".join(f"int({path} IS NOT NULL)" for path in paths))
