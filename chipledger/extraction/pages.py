"""HTML parsing and validation shared by all four page types."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chipledger import extraction
from chipledger.extraction.markup import parse
from chipledger.operators.sizes import spread_if_small
from chipledger.session import set_default_arrow_batch_size

# Serialize this package with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(extraction)

# Extracted fields use far more memory as Python objects than in an Arrow array.
_PAGE_BATCH_SIZE = 64


def parse_pages(
    pages: DataFrame,
    kind: str,
    extract_fields: Callable[[Element], dict[str, Any]],
    raw_schema: StructType,
    faults: Mapping[str, Column],
) -> DataFrame:
    """Return one row per page with its input columns, extracted fields, ``kind`` and ``reason``.

    Args:
        extract_fields: Extracts the raw fields from one page's element tree.
        raw_schema: Schema of the fields returned by ``extract_fields``.
        faults: Error conditions on those fields, keyed by reason. A page's reason is ``no_html``
            if its HTML is null, otherwise the first matching key, or null if the page is valid.

    Only invalid pages retain their ``html``, which is needed for quarantine. Invalid UTF-8 bytes,
    such as those at the end of a truncated download, are replaced with U+FFFD. Each task holds
    only a few megabytes of pages in memory at a time.
    """
    set_default_arrow_batch_size(pages.sparkSession)
    arrow_type = to_arrow_type(raw_schema)

    @F.arrow_udf(raw_schema)
    def parse_html_batch(batch: pa.Array) -> pa.Array:
        arrays = [pa.array([], arrow_type)]
        for offset in range(0, len(batch), _PAGE_BATCH_SIZE):
            chunk = batch.slice(offset, _PAGE_BATCH_SIZE)
            rows = [
                extract_fields(parse(html.as_py())) if html.is_valid else None
                for html in chunk
            ]
            arrays.append(pa.array(rows, arrow_type))
        return pa.concat_arrays(arrays)

    reason = F.when(F.col("html").isNull(), "no_html")
    for name, condition in faults.items():
        reason = reason.when(condition, name)

    # Mark as nondeterministic, or the optimizer inlines the UDF in later filters and parses twice.
    parse_udf = parse_html_batch.asNondeterministic()
    return (
        spread_if_small(pages, "page_id")
        .withColumn("html", F.make_valid_utf8("html"))
        .withColumn("located", parse_udf("html"))
        .select(F.lit(kind).alias("kind"), *pages.columns, "located.*")
        .withColumn("reason", reason)
        .withColumn("html", F.when(F.col("reason").isNotNull(), F.col("html")))
    )


def sound(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed pages that passed validation."""
    return parsed_df.where(F.col("reason").isNull())
