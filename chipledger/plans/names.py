"""Register new names in the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chipledger.extraction.latest import select_latest_model_names, parse_latest_pages
from chipledger.extraction.ranking import (
    validate_for_name_discovery,
    parse_ranking_pages,
    select_ranking_model_names,
)
from chipledger.operators.dimensions import MODELS, Dimension
from chipledger.plans.quarantine import set_aside
from chipledger.session import run_concurrently
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.tables import Table
from chipledger.sources.warehouse import Warehouse


@scratch_scope()
def register_names(table: Table, dimension: Dimension, rows: DataFrame) -> DataFrame:
    """Append unregistered names from ``rows`` with the next available ids; return the new rows."""
    return table.append_if_any(dimension.additions(rows, table.read()))


@scratch_scope()
def sync_model_names(
    warehouse: Warehouse, latest_pages: DataFrame, ranking_pages: DataFrame
) -> DataFrame:
    """Register processor names from the latest runs and the ranking, and return the new rows."""
    latest, ranking = run_concurrently(
        warehouse.spark,
        lambda: materialize(parse_latest_pages(latest_pages)),
        lambda: materialize(
            validate_for_name_discovery(parse_ranking_pages(ranking_pages)).drop(
                "sections"
            )
        ),
    )
    names = select_latest_model_names(latest).union(select_ranking_model_names(ranking))
    new_names, _ = run_concurrently(
        warehouse.spark,
        lambda: register_names(warehouse.model_names, MODELS, names),
        lambda: set_aside(warehouse, latest, ranking),
    )
    return new_names
