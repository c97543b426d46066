"""Model and system dimensions: detect new names, assign surrogate keys, and map names and ids.

Name matching is exact and null-safe. Earlier failed loads may have left a name with two ids or
an id with two names, so every lookup first deduplicates the dimension on the join key to prevent
fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.joins import distinct_except, lookup
from chipledger.operators.numbering import number_rows
from chipledger.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """The id and name columns of an insert-only dimension table."""

    id: str
    name: str

    def highest_id(self, dim_df: DataFrame) -> int:
        """Return the highest stored id, or 0 for an empty table."""
        return dim_df.agg(F.coalesce(F.max(self.id), F.lit(0))).first()[0]

    def unseen_names(self, df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Return the distinct names in ``df`` that are not in the dimension table."""
        return distinct_except(df.select(self.name), dim_df)

    def additions(self, df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Build dimension rows for new names, assigning the next available ids.

        Ids are assigned in name order, nulls first, so the result is deterministic.
        """
        new_names = materialize(self.unseen_names(df, dim_df))
        if new_names.isEmpty():
            return dim_df.select(self.id, self.name).limit(0)
        numbered = number_rows(
            new_names, [self.name], self.id, start=self.highest_id(dim_df) + 1
        )
        return numbered.select(self.id, self.name)

    def name_per_id(self, dim_df: DataFrame) -> DataFrame:
        """Deduplicate by id, keeping the maximum non-null name."""
        return dim_df.groupBy(self.id).agg(F.max(self.name).alias(self.name))

    def id_per_name(self, dim_df: DataFrame) -> DataFrame:
        """Deduplicate by name, keeping the highest id."""
        return dim_df.groupBy(self.name).agg(F.max(self.id).alias(self.id))


MODELS = Dimension("cpu_model_id", "cpu_model")
SYSTEMS = Dimension("system_id", "system")


def encode_keys(
    runs: DataFrame, model_names: DataFrame, system_names: DataFrame
) -> DataFrame:
    """Replace model and system names with ids, flagging unmatched rows in ``has_unknown_name``."""
    encoded = runs
    for dimension, dim_df in ((MODELS, model_names), (SYSTEMS, system_names)):
        ids = dimension.id_per_name(dim_df)
        encoded = lookup(
            encoded, ids, dimension.name, match_nulls=True, skewed_like=runs
        )
    has_unknown_name = F.col(MODELS.id).isNull() | F.col(SYSTEMS.id).isNull()
    return encoded.drop(MODELS.name, SYSTEMS.name).withColumn(
        "has_unknown_name", has_unknown_name
    )


def decode_keys(
    results: DataFrame, model_names: DataFrame, system_names: DataFrame
) -> DataFrame:
    """Add the ``cpu_model`` and ``system`` names, which are null for null or unknown ids."""
    decoded = results
    for dimension, dim_df in ((MODELS, model_names), (SYSTEMS, system_names)):
        decoded = lookup(
            decoded, dimension.name_per_id(dim_df), dimension.id, skewed_like=results
        )
    return decoded


def summarize_name_occurrences(
    latest_names: DataFrame, ranking_names: DataFrame, model_names: DataFrame
) -> DataFrame:
    """Return occurrence counts, first-seen time and an ``is_new`` flag per scraped processor name.

    Args:
        latest_names: ``cpu_model`` and ``fetched_at`` for each entry on the latest pages.
        ranking_names: The same columns for each name cell on the ranking pages.
    """
    sources = {
        "latest": latest_names,
        "ranking": ranking_names,
        "stored": model_names.select(MODELS.name),
    }
    latest, ranking, stored = (
        df.withColumn("source", F.lit(source)) for source, df in sources.items()
    )
    source = F.col("source")
    return (
        latest.unionByName(ranking)
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(MODELS.name)
        .agg(
            F.count_if(source == "latest").alias("latest_entries"),
            F.count_if(source == "ranking").alias("ranking_cells"),
            F.min("fetched_at").alias("first_seen"),
            F.bool_and(source != "stored").alias("is_new"),
        )
        .where(F.col("latest_entries") + F.col("ranking_cells") > 0)
    )


def ambiguous_model_ids(model_names: DataFrame) -> DataFrame:
    """Return the ids that map to more than one name, with their ``name_count``."""
    return (
        _count_names_per_id(model_names)
        .where(F.col("name_count") > 1)
        .drop(MODELS.name)
    )


def find_duplicate_model_ids(model_names: DataFrame) -> DataFrame:
    """Return ``old_id``, ``new_id`` and ``cpu_model`` for each id whose name also has a higher id.

    Ambiguous ids are excluded because their rows cannot be attributed to a single name.
    """
    unambiguous = (
        _count_names_per_id(model_names)
        .where(F.col("name_count") == 1)
        .drop("name_count")
    )
    old_ids = unambiguous.withColumnRenamed(MODELS.id, "old_id")
    return (
        lookup(old_ids, MODELS.id_per_name(unambiguous), MODELS.name, match_nulls=True)
        .where(F.col("old_id") != F.col(MODELS.id))
        .select("old_id", F.col(MODELS.id).alias("new_id"), MODELS.name)
    )


def remap_model_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace each model id that matches an ``old_id`` in ``id_mapping`` with its ``new_id``."""
    new_ids = id_mapping.select(F.col("old_id").alias(MODELS.id), "new_id")
    joined = lookup(df, new_ids, MODELS.id)
    return joined.withColumn(MODELS.id, F.coalesce("new_id", MODELS.id)).drop("new_id")


def _count_names_per_id(model_names: DataFrame) -> DataFrame:
    return (
        model_names.distinct()
        .groupBy(MODELS.id)
        .agg(F.max(MODELS.name).alias(MODELS.name), F.count("*").alias("name_count"))
    )
