"""Infer makers and product families from free-text system names.

System names run from general to specific: maker, family, then a model or serial code. The
boundaries are inferred from prefix frequencies, so no brand list is needed. The maker is the
prefix shared by nearly all names with the same first word, such as ``Smith & Sons``. The family
is the next word, if enough names share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.functions.text import SPACE
from chipledger.operators.comparisons import mean, pooled_mean, sum_count_aggs
from chipledger.operators.dimensions import SYSTEMS
from chipledger.operators.joins import lookup
from chipledger.operators.statistics import MODEL_KEY
from chipledger.schemas import SCORE_COLUMNS
from chipledger.sources.scratch import materialize

FAMILY_KEYS = ["maker", "family"]

# Prefix depth of the first pass, enough for most names. Each further pass doubles the depth.
_FIRST_PASS_WORDS = 8


def infer_system_families(
    system_names: DataFrame, min_support: int = 3, min_share: float = 0.9
) -> DataFrame:
    """Return each ``system_id`` with its name and inferred ``maker`` and ``family``.

    Matching ignores case and spacing, and the output uses the most common spelling. Placeholders
    and one-off names get a null maker and family; a known maker's one-off product gets a null
    family.

    Args:
        min_support: Minimum number of systems required to identify a maker or family.
        min_share: Minimum fraction of the names with the same first word that must share a longer
            prefix for it to count as the maker.
    """
    words = F.array_remove(F.split(F.regexp_replace("system", SPACE, " "), " "), "")
    tokenized = SYSTEMS.name_per_id(system_names).withColumn("words", words)
    prefixes = _find_frequent_prefixes(tokenized, min_support)
    makers = materialize(_infer_makers(prefixes, min_share))

    depth = F.col("depth")
    with_maker = lookup(
        tokenized.withColumn("brand", _normalized_prefix(F.lit(1))), makers, "brand"
    ).withColumn(
        "opening", F.when(F.array_size("words") > depth, _normalized_prefix(depth + 1))
    )
    families = prefixes.select(
        "opening", F.substring_index("spelling", " ", -1).alias("family")
    )
    return lookup(with_maker, families, "opening").select(
        "system_id", "system", *FAMILY_KEYS
    )


def aggregate_family_scores(families: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate system, processor and run counts and mean scores by maker and family.

    Raw means mostly reflect a family's processor mix. ``<kind>_vs_expected`` controls for this by
    dividing the family's scores by the same processors' means across all systems, so a value below
    1 suggests throttling. Runs from unknown systems are grouped under a null maker.
    """
    families = materialize(families.select("system_id", *FAMILY_KEYS))
    runs = results.select("system_id", MODEL_KEY, *SCORE_COLUMNS.values())
    totals = materialize(
        lookup(runs, families, "system_id")
        .groupBy(*FAMILY_KEYS, MODEL_KEY)
        .agg(*sum_count_aggs())
    )
    model_means = totals.groupBy(MODEL_KEY).agg(
        *(pooled_mean(kind).alias(f"usual_{kind}") for kind in SCORE_COLUMNS)
    )

    def ratio_to_expected(kind: str) -> Column:
        expected_mean = F.col(f"usual_{kind}")
        count = F.col(f"{kind}_count")
        actual_sum = F.when(expected_mean.isNotNull(), mean(kind) * count)
        return F.try_divide(F.sum(actual_sum), F.sum(expected_mean * count))

    system_counts = families.groupBy(FAMILY_KEYS).agg(
        F.count("*").alias("system_count")
    )
    return (
        lookup(totals, model_means, MODEL_KEY)
        .unionByName(system_counts, allowMissingColumns=True)
        .groupBy(FAMILY_KEYS)
        .agg(
            F.zeroifnull(F.sum("system_count")).alias("system_count"),
            F.count(MODEL_KEY).alias("model_count"),
            F.zeroifnull(F.sum("data_count")).alias("data_count"),
            *(
                pooled_mean(kind).alias(f"mean_{column}")
                for kind, column in SCORE_COLUMNS.items()
            ),
            *(
                ratio_to_expected(kind).alias(f"{kind}_vs_expected")
                for kind in SCORE_COLUMNS
            ),
        )
    )


def _raw_prefix(depth: Column) -> Column:
    return F.array_join(F.slice("words", 1, depth), " ")


def _normalized_prefix(depth: Column) -> Column:
    return F.lower(_raw_prefix(depth))


def _find_frequent_prefixes(tokenized: DataFrame, min_support: int) -> DataFrame:
    """Find word prefixes of any length that occur in at least ``min_support`` names.

    The ``names`` column holds each prefix's count. Each pass only processes names whose prefix was
    still frequent at the previous pass's maximum depth.
    """
    max_depth = _FIRST_PASS_WORDS
    prefixes = new_prefixes = materialize(
        _find_prefixes_in_depth_range(tokenized, 1, max_depth, min_support)
    )
    while not (
        longest_prefixes := new_prefixes.where(F.col("depth") == max_depth).select(
            "opening"
        )
    ).isEmpty():
        with_prefix = tokenized.withColumn(
            "opening", _normalized_prefix(F.lit(max_depth))
        )
        tokenized = materialize(
            lookup(with_prefix, longest_prefixes, "opening", "left_semi").drop(
                "opening"
            )
        )
        new_prefixes = materialize(
            _find_prefixes_in_depth_range(
                tokenized, max_depth + 1, 2 * max_depth, min_support
            )
        )
        prefixes = prefixes.union(new_prefixes)
        max_depth = 2 * max_depth
    return prefixes


def _find_prefixes_in_depth_range(
    tokenized: DataFrame, min_depth: int, max_depth: int, min_support: int
) -> DataFrame:
    depths = F.sequence(
        F.lit(min_depth), F.least(F.array_size("words"), F.lit(max_depth))
    )
    most_common_spelling = F.min(F.struct(-F.col("names"), "spelling")).spelling
    return (
        tokenized.where(F.array_size("words") >= min_depth)
        .withColumn("depth", F.explode(depths))
        .groupBy("depth", _raw_prefix(F.col("depth")).alias("spelling"))
        .agg(F.count("*").alias("names"))
        .groupBy("depth", F.lower("spelling").alias("opening"))
        .agg(F.sum("names").alias("names"), most_common_spelling.alias("spelling"))
        .where(F.col("names") >= min_support)
        .withColumn("brand", F.substring_index("opening", " ", 1))
    )


def _infer_makers(prefixes: DataFrame, min_share: float) -> DataFrame:
    """Infer the ``maker`` and its word count (``depth``) for each first word (``brand``)."""
    depth = F.col("depth")
    brand_stats = prefixes.groupBy("brand").agg(
        F.max("names").alias("all_names"), F.max(depth).alias("deepest")
    )
    # Reserve the last shared word for the family, or a single-family maker's name would include it.
    is_maker = (depth == 1) | (
        (depth < F.col("deepest")) & (F.col("names") >= min_share * F.col("all_names"))
    )
    return (
        lookup(prefixes, brand_stats, "brand")
        .where(is_maker)
        .groupBy("brand")
        .agg(F.max(depth).alias("depth"), F.max_by("spelling", depth).alias("maker"))
    )
