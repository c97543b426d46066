"""Parse processor and memory descriptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chipledger.functions.text import SPACE, first_match, parse_integer, strip

MEGAHERTZ_PER_UNIT = {"MHz": 1, "GHz": 1000}
MEGABYTES_PER_UNIT = {"MB": 1, "GB": 1024, "TB": 1024 * 1024}


def split_cpu_info(lines: Column) -> dict[str, Column]:
    """Parse ``cpu_model``, ``frequency`` and ``cores`` from a listing's three non-blank lines.

    Parsing is positional: if a listing has no clock speed, its core count ends up in
    ``frequency`` and ``cores`` is null.
    """
    model, frequency, cores_line = (F.get(lines, index) for index in range(3))
    core_count = parse_integer(strip(F.regexp_replace(cores_line, "cores?|[()]", "")))
    return {
        "cpu_model": strip(model),
        "frequency": strip(frequency),
        "cores": F.when(cores_line.contains("core"), core_count),
    }


def parse_frequency_cores(cell_text: Column, model_name: Column) -> dict[str, Column]:
    """Parse ``frequency`` and ``cores`` from a ranking's name cell, ignoring the model name."""
    description = F.replace(cell_text, model_name)
    return {
        "frequency": first_match(description, f"(?<![0-9.])([0-9.]++{SPACE}*+GHz)"),
        "cores": first_match(description, r"\(([0-9]+) cores?\)").try_cast("bigint"),
    }


def parse_quantity(text: Column, unit_factors: Mapping[str, int]) -> Column:
    """Strictly parse a number, optional space and unit, then apply the unit's conversion factor."""
    number_pattern = r"\A([0-9]{1,9}(?:\.[0-9]+)?) ?"
    return F.coalesce(
        *(
            first_match(text, rf"{number_pattern}{unit}\z").try_cast("double") * factor
            for unit, factor in unit_factors.items()
        )
    )


def topology_count(topology: Column, component: str) -> Column:
    """Extract the first count of a component, e.g. ``Core`` in ``1 Processor, 8 Cores``."""
    pattern = rf"(?:\A|,) *+([0-9]{{1,9}}) {component}s? *+(?:,|\z)"
    return first_match(topology, pattern).try_cast("int")


def distinct_word_count(text: Column) -> Column:
    """Count distinct space-separated words, returning null for null input."""
    return F.array_size(F.array_distinct(F.array_remove(F.split(text, " "), "")))
