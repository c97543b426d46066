"""Document fingerprints that can be subtracted to identify which paragraphs differ.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is hashed to one cell in each of three tables. A cell stores the
count of its digests, their XOR, and the XOR of their checksums. Subtracting two sketches cancels
the digests they share. The difference is decoded by peeling: a *pure* cell holds a single digest,
and removing that digest from its other cells exposes more pure cells, until the sketch is empty.
If peeling stalls, it is retried with wider tables.

A sketch is stored as a sorted array of its non-empty cells. All operations are implemented as Spark
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.llm.corpus import let

DEFAULT_WIDTH = 16

_NUM_TABLES = 3
_GROWTH_FACTOR = 4
_MAX_WIDTH = 1 << 40
# Tables that need more passes than this are nearly full and are treated as stalled.
_MAX_PEEL_PASSES = 12
_CELLS_SCHEMA = (
    "array<struct<cell: bigint, count: bigint, digests: bigint, checks: bigint>>"
)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's non-empty lines (empty for a null text)."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def sketch(digests: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Build a sketch from a set of digests, using three tables of ``width`` cells."""
    return _sum_cells(
        _entries_to_cells(
            F.transform(digests, lambda d: _entry(d, F.lit(1))), F.lit(width)
        )
    )


def serialize_sketch(cells: Column) -> Column:
    """Serialize a sketch to a canonical string whose size is bounded by the table width."""
    cell_strings = F.transform(
        cells,
        lambda c: F.concat_ws(
            ":", c["cell"], c["count"], F.hex(c.digests), F.hex(c.checks)
        ),
    )
    return F.concat(F.lit("["), F.array_join(cell_strings, " "), F.lit("]"))


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse a string produced by :func:`serialize_sketch` back into a sketch."""

    def parse_cell(fields: Column) -> Column:
        return F.struct(
            fields[0], fields[1], *(F.conv(fields[i], 16, -10) for i in (2, 3))
        )

    cell_strings = F.regexp_extract_all(fingerprint, F.lit("[0-9A-F:-]+"), 0)
    return F.transform(
        cell_strings, lambda cell: let(F.split(cell, ":"), parse_cell)
    ).cast(_CELLS_SCHEMA)


def subtract(old: Column, new: Column) -> Column:
    """Subtract two sketches, counting digests only in ``old`` as 1 and only in ``new`` as -1."""
    negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
    return _sum_cells(F.concat(old, negated))


def peel(difference: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Decode the ``removed`` and ``added`` digests; ``complete`` is true if all were recovered."""

    def remove_entries(state: Column, pure_entries: Column) -> Column:
        negated = F.transform(
            pure_entries, lambda entry: _entry(entry["digest"], -entry["count"])
        )
        cells = _sum_cells(
            F.concat(state["cells"], _entries_to_cells(negated, F.lit(width)))
        )
        return _peel_state(
            cells, F.concat(state["found"], pure_entries), F.size(pure_entries) == 0
        )

    def peel_once(state: Column, _: Column) -> Column:
        is_done = state["stalled"] | (F.size(state["cells"]) == 0)
        return F.when(is_done, state).otherwise(
            let(
                _pure_entries(state["cells"]),
                lambda pure_entries: remove_entries(state, pure_entries),
            )
        )

    def build_result(state: Column) -> Column:
        def get_digests(count: int) -> Column:
            return F.sort_array(
                F.filter(state["found"], lambda e: e["count"] == count)["digest"]
            )

        is_complete = (F.size(state["cells"]) == 0).alias("complete")
        return F.struct(
            get_digests(1).alias("removed"), get_digests(-1).alias("added"), is_complete
        )

    empty_entries = F.array().cast("array<struct<digest: bigint, count: bigint>>")
    initial_state = _peel_state(difference, empty_entries, F.lit(False))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_PASSES)),
        initial_state,
        peel_once,
        build_result,
    )


def reconcile(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Compare two digest sets using sketches, increasing the width until peeling succeeds.

    Returns a struct with the ``removed`` and ``added`` digests, the ``width`` that succeeded, and
    ``likeness``: the Jaccard similarity of the sets, or 1 if both are empty.
    """
    if not 1 <= width <= _MAX_WIDTH:
        raise ValueError(f"the width must lie between 1 and {_MAX_WIDTH}")
    widths = [width]
    while widths[-1] < _MAX_WIDTH:
        widths.append(widths[-1] * _GROWTH_FACTOR)

    def try_decode(state: Column, next_width: Column) -> Column:
        peeled = peel(
            subtract(sketch(old, next_width), sketch(new, next_width)), next_width
        )
        next_state = F.struct(peeled.alias("peeled"), next_width.alias("width"))
        return F.when(state["peeled"]["complete"], state).otherwise(next_state)

    def build_result(state: Column) -> Column:
        removed = state["peeled"]["removed"]
        added = state["peeled"]["added"]
        jaccard = F.try_divide(
            F.size(old) - F.size(removed), F.size(old) + F.size(added)
        )
        result = F.struct(
            removed.alias("removed"),
            added.alias("added"),
            state["width"].alias("width"),
            F.coalesce(jaccard, F.lit(1.0)).alias("likeness"),
        )
        decode_error = F.raise_error("two sketches could not be peeled at any width")
        return F.when(state["peeled"]["complete"], result).otherwise(decode_error)

    initial_state = F.lit(None).cast(
        "struct<peeled: struct<removed: array<bigint>, added: array<bigint>, complete: boolean>,"
        " width: bigint>"
    )
    return F.aggregate(
        F.lit(widths).cast("array<bigint>"), initial_state, try_decode, build_result
    )


def compare_versions(
    df: DataFrame, *other_cols: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint ``text`` and compare it with each text column named in ``other_cols``.

    Adds ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and a
    ``<name>_difference`` struct as returned by :func:`reconcile`. Existing columns with these names
    are replaced.

    Null text is treated as empty and has the fingerprint ``[]``. Paragraphs are deduplicated and
    their order is ignored. A text of ``n`` paragraphs takes about ``n log n`` steps. Rows are
    processed independently without a shuffle, so null ids and duplicate rows are preserved, and
    empty input produces no rows.
    """
    fingerprint_cols = {"text": "fingerprint"} | {
        name: f"{name}_fingerprint" for name in other_cols
    }
    diff_cols = {name: f"{name}_difference" for name in other_cols}
    digests_df = df.drop(*fingerprint_cols.values(), *diff_cols.values()).select(
        F.struct("*").alias("row"),
        *(
            paragraph_digests(F.col(name)).alias(f"set{i}")
            for i, name in enumerate(fingerprint_cols)
        ),
    )
    digest_sets = {name: F.col(f"set{i}") for i, name in enumerate(fingerprint_cols)}
    compared_df = digests_df.select(
        "row",
        *(
            serialize_sketch(sketch(digest_sets[name], width)).alias(alias)
            for name, alias in fingerprint_cols.items()
        ),
        *(
            reconcile(digest_sets["text"], digest_sets[name], width).alias(alias)
            for name, alias in diff_cols.items()
        ),
    )
    return compared_df.select("row.*", *compared_df.columns[1:])


def _entry(digest: Column, count: Column) -> Column:
    return F.struct(digest.alias("digest"), count.cast("long").alias("count"))


def _peel_state(cells: Column, decoded_entries: Column, is_stalled: Column) -> Column:
    return F.struct(
        cells.alias("cells"),
        decoded_entries.alias("found"),
        is_stalled.alias("stalled"),
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(_NUM_TABLES))


def _entries_to_cells(entries: Column, width: Column) -> Column:
    """Expand each entry into one unaggregated cell per table."""

    def build_cell(entry: Column, table: Column) -> Column:
        digest = entry["digest"]
        cell_idx = table * width.cast("long") + F.pmod(F.xxhash64(digest, table), width)
        return F.struct(cell_idx, entry["count"], digest, _checksum(digest))

    tables = F.lit(list(range(_NUM_TABLES)))
    nested = F.transform(
        entries, lambda entry: F.transform(tables, lambda t: build_cell(entry, t))
    )
    return F.flatten(nested).cast(_CELLS_SCHEMA)


def _sum_cells(cells: Column) -> Column:
    """Aggregate cells by index and drop those that cancel out."""

    def merge_cells(acc: Column, cell: Column) -> Column:
        return F.struct(
            acc["cell"].alias("cell"),
            (acc["count"] + cell["count"]).alias("count"),
            acc["digests"].bitwiseXOR(cell["digests"]).alias("digests"),
            acc["checks"].bitwiseXOR(cell["checks"]).alias("checks"),
        )

    def find_run_ends(sorted_cells: Column) -> Column:
        def get_run_end(cell: Column, i: Column) -> Column:
            return F.when(
                ~cell["cell"].eqNullSafe(F.get(sorted_cells, i + 1)["cell"]), i + 1
            )

        return F.filter(
            F.transform(sorted_cells, get_run_end), lambda end: end.isNotNull()
        )

    def sum_runs(sorted_cells: Column, ends: Column) -> Column:
        def sum_run(end: Column, run_idx: Column) -> Column:
            start = F.coalesce(F.get(ends, run_idx - 1), F.lit(0))
            return F.aggregate(
                F.slice(sorted_cells, start + 2, end - start - 1),
                sorted_cells[start],
                merge_cells,
            )

        return F.transform(ends, sum_run)

    sums = let(
        F.sort_array(cells),
        lambda arr: let(find_run_ends(arr), lambda ends: sum_runs(arr, ends)),
    )
    return F.filter(
        sums, lambda c: (c["count"] != 0) | (c["digests"] != 0) | (c["checks"] != 0)
    )


def _pure_entries(cells: Column) -> Column:
    """Return the deduplicated entries of cells that hold exactly one digest."""
    pure_cells = F.filter(
        cells,
        lambda c: (F.abs(c["count"]) == 1) & (c["checks"] == _checksum(c["digests"])),
    )
    entries = F.sort_array(
        F.transform(pure_cells, lambda cell: _entry(cell["digests"], cell["count"]))
    )
    return let(
        entries,
        lambda arr: F.filter(
            arr, lambda entry, i: ~entry.eqNullSafe(F.get(arr, i - 1))
        ),
    )
