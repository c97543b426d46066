"""JSON and CSV dumps for consumers outside Spark.

Dump files are stored in ``<path>/current``. Each new dump replaces the previous one.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import chain, groupby, islice

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chipledger.operators.joins import lookup
from chipledger.schemas import LONG, RUNS_SCHEMA, TEXT, struct
from chipledger.session import preferring, get_shuffle_partitions
from chipledger.sources.editions import get_published_path, publishing
from chipledger.sources.sheets import CSV_OPTIONS, read_sheet, write_sheet
from chipledger.sources.small_files import (
    Batches,
    arrow_reaches,
    entries,
    map_files,
    repartition_names,
    write_file,
)
from chipledger.sources.storage import Folder, PathArgument

_RUN_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_MAX_FOLDER_SLUG_LENGTH = 60
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROWS_PER_BATCH = 10_000


def dump_json(rows: DataFrame, path: PathArgument) -> None:
    """Write one JSON object per row, including null fields."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.json(staging_path, ignoreNullFields=False, encoding="UTF-8")


def read_json_dump(
    spark: SparkSession, path: PathArgument, schema: StructType
) -> DataFrame:
    """Read the latest :func:`dump_json` output, failing on malformed records."""
    return spark.read.json(get_published_path(path), schema, mode="FAILFAST")


def dump_runs_by_search(runs_df: DataFrame, path: PathArgument) -> None:
    """Write runs as CSV, with one ``runs/search=<name>`` partition per ``search_term``.

    A term can be empty, too long for a file name, or differ from another only in case. Partition
    names are therefore a slug plus a hash, and the ``terms`` sheet maps them back to the terms.
    """
    spark = runs_df.sparkSession
    partition_col = _folder_name(F.col("search_term")).alias("search")
    # Range partitioning keeps a small search in one file and splits a large one across several.
    partitioned_df = runs_df.select(
        *RUNS_SCHEMA.fieldNames(), partition_col
    ).repartitionByRange(get_shuffle_partitions(spark), "search", "cpu_result_id")
    with publishing(spark, path) as staging_path:
        target = Folder(spark, f"{staging_path}/runs")
        target.make()
        if arrow_reaches(target.uri):
            _write_in_tasks(partitioned_df, target.uri)
            target.create("_SUCCESS")
        else:
            partitioned_df.write.partitionBy("search").options(**_RUN_CSV_OPTIONS).csv(
                target.path, "append"
            )
        terms_df = (
            runs_df.select("search_term")
            .distinct()
            .select(partition_col, "search_term")
        )
        write_sheet(terms_df, f"{staging_path}/terms", header=False)


def read_runs_by_search(spark: SparkSession, path: PathArgument) -> DataFrame:
    """Read the latest :func:`dump_runs_by_search` output. Empty CSV strings are read as null."""
    dump_path = get_published_path(path)
    terms_df = read_sheet(spark, f"{dump_path}/terms", ["search", "search_term"])
    if arrow_reaches(uri := Folder(spark, f"{dump_path}/runs").uri):
        return _read_in_tasks(terms_df, uri)
    schema = StructType([*RUNS_SCHEMA, *struct(search=TEXT)])
    # By default, partition discovery launches one task per folder.
    parallelism = spark.sparkContext.defaultParallelism
    with preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        runs_df = spark.read.options(**_RUN_CSV_OPTIONS).csv(
            f"{dump_path}/runs", schema
        )
    return lookup(runs_df, terms_df, "search").drop("search")


def _write_in_tasks(partitioned_df: DataFrame, uri: str) -> None:
    """Write one CSV file per search from each task. Task retries are idempotent."""
    header = ",".join(RUNS_SCHEMA.names)

    def write_partition(
        fs: FileSystem, base_path: str, batches: Batches
    ) -> Iterator[list]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
        file_count = 0
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for search, search_rows in groupby(rows, lambda row: row[0]):
            folder = f"{base_path}/search={search or _NULL_PARTITION}"
            fs.create_dir(folder)
            lines = chain([header], (line for _, line in search_rows))
            write_file(fs, folder, file_name, (f"{line}\n".encode() for line in lines))
            file_count += 1
        yield [[file_count]]

    line_col = F.to_csv(F.struct(*RUNS_SCHEMA.names), _RUN_CSV_OPTIONS).alias("line")
    sorted_df = partitioned_df.sortWithinPartitions("search").select("search", line_col)
    map_files(sorted_df, uri, write_partition, struct(files=LONG)).collect()


def _read_in_tasks(terms_df: DataFrame, uri: str) -> DataFrame:
    """Read the search partitions in parallel tasks, failing on malformed rows or values."""
    columns = [*RUNS_SCHEMA.names, "search_term"]

    def read_search_rows(
        fs: FileSystem, base_path: str, search: str, term: str
    ) -> Iterator[list]:
        for entry in entries(fs, f"{base_path}/search={search or _NULL_PARTITION}"):
            with io.TextIOWrapper(
                fs.open_input_stream(entry.path), "utf-8", newline=""
            ) as stream:
                for cells in islice(
                    filter(None, csv.reader(stream, strict=True)), 1, None
                ):
                    if len(cells) != len(columns) - 1:
                        raise ValueError(
                            f"{entry.path} has a row of {len(cells)} cells"
                        )
                    yield [*(cell or None for cell in cells), term if search else None]

    def read_partition(
        fs: FileSystem, base_path: str, batches: Batches
    ) -> Iterator[list]:
        csv.field_size_limit(2**31 - 1)
        searches = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        rows = chain.from_iterable(
            read_search_rows(fs, base_path, *search) for search in searches
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield list(map(list, zip(*chunk)))

    string_schema = struct(**dict.fromkeys(columns, TEXT))
    raw_df = map_files(
        repartition_names(terms_df, "search"), uri, read_partition, string_schema
    )
    return raw_df.withColumns(
        {field.name: _cast_or_fail(field) for field in RUNS_SCHEMA}
    )


def _cast_or_fail(field: StructField) -> Column:
    value = F.col(field.name)
    cast_error = F.raise_error(
        F.concat(F.lit(f"malformed {field.name} in the dump: "), value)
    )
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(field.dataType), cast_error)
    )


def _folder_name(term: Column) -> Column:
    slug = F.left(F.regexp_replace(term, r"\W+", "_"), F.lit(_MAX_FOLDER_SLUG_LENGTH))
    return F.concat_ws("-", slug, F.md5(term))
