"""Landing zone that stores fetched pages as raw HTML files.

Each page kind has its own folder, with HTML stored at ``<kind>/<crawl_id>/<page_id>.html``. Detail
pages belong to no crawl and are grouped by ID range instead. ``<kind>/fetches`` is the fetch log:
JSON Lines with the remaining columns of every fetch, including those that got no response.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from chipledger.operators.sizes import spread_if_small
from chipledger.schemas import LONG, TABLE_SCHEMAS, TEXT, struct
from chipledger.sources.small_files import (
    Batches,
    arrow_reaches,
    entries,
    map_files,
    open_storage,
    repartition_names,
    write_file,
)
from chipledger.sources.storage import Folder, PathArgument

_FETCH_LOG_FOLDER = "fetches"
_LOG_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}
_PAGES_PER_BLOCK = 10_000
_BYTES_AT_ONCE = 4 << 20


def land_pages(pages: DataFrame, kind: str, path: PathArgument) -> int:
    """Write each page with HTML to a UTF-8 file, log every fetch, and return the file count.

    Spark's text writer would append a newline to every file, so the tasks write the exact bytes
    through Arrow's file systems (local, HDFS, S3, GCS or Azure). A file gets its final name only
    when it is complete, and task retries rewrite the same file. The pages are scanned once: the
    tasks that write them also write the log, which Spark commits after all tasks finish.
    """
    folder = Folder(pages.sparkSession, f"{path}/{kind}")
    folder.make()
    sized_df = spread_if_small(pages, "page_id").withColumn(
        "html_bytes", F.octet_length("html")
    )
    log_schema = sized_df.drop("html").schema
    file_count = pages.sparkSession.sparkContext.accumulator(0)

    def write_partition(
        fs: FileSystem, base_path: str, batches: Batches
    ) -> Iterator[list]:
        created_folders = set()
        for batch in batches:
            page_keys = zip(
                batch["subfolder"].to_pylist(), batch["page_id"].to_pylist()
            )
            for (subfolder, page_id), html in zip(page_keys, batch["html"]):
                if html.is_valid:
                    if subfolder not in created_folders:
                        fs.create_dir(f"{base_path}/{subfolder}")
                        created_folders.add(subfolder)
                    write_file(
                        fs,
                        f"{base_path}/{subfolder}",
                        f"{page_id}.html",
                        [html.as_buffer()],
                    )
            file_count.add(len(batch) - batch["html"].null_count)
            yield batch.select(log_schema.names).columns

    block_col = F.concat(F.lit("block-"), F.floor(F.col("page_id") / _PAGES_PER_BLOCK))
    subfolder_col = F.col("crawl_id") if "crawl_id" in pages.columns else block_col
    fetches_df = map_files(
        sized_df.withColumn("subfolder", subfolder_col),
        folder.uri,
        write_partition,
        log_schema,
    )
    fetches_df.write.options(**_LOG_OPTIONS).json(
        folder.child(_FETCH_LOG_FOLDER), mode="append"
    )
    return file_count.value


def read_landed_files(
    spark: SparkSession, path: PathArgument, kind: str | None = None
) -> DataFrame:
    """Read each non-empty file's ``html``, with ``kind``, ``page_id`` and ``crawl_id`` from its path.

    If ``kind`` is given, only that kind's folder is listed. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    folder = Folder(spark, f"{path}/{kind or ''}")
    if arrow_reaches(folder.uri):
        files_df = _with_html(
            _list_files(spark, folder.uri, 1 if kind else 2), folder.uri
        )
    else:
        files_df = (
            spark.read.schema("html string")
            .text(
                folder.path,
                wholetext=True,
                pathGlobFilter="*.html",
                recursiveFileLookup=True,
            )
            .withColumn("file", F.col("_metadata.file_path"))
        )
    return files_df.select(
        *_columns_from_path(), F.make_valid_utf8("html").alias("html")
    )


def read_landed_pages(spark: SparkSession, path: PathArgument, kind: str) -> DataFrame:
    """Read pages of one kind in the schema the load jobs expect, one row per logged fetch.

    ``html`` is null if the file is missing or the fetch got no response.
    """
    schema = TABLE_SCHEMAS[f"{kind}_pages"]
    log_schema = StructType(
        [*(f for f in schema if f.name != "html"), *struct(html_bytes=LONG)]
    )
    fetches_df = (
        spark.read.options(**_LOG_OPTIONS)
        .json(f"{path}/{kind}/{_FETCH_LOG_FOLDER}", log_schema)
        .distinct()
    )
    if arrow_reaches(uri := Folder(spark, f"{path}/{kind}").uri):
        # Join before reading to keep the HTML out of the shuffle. Hint a sort-merge join because
        # Spark cannot estimate the number of files and would broadcast their paths.
        paths_df = _list_files(spark, uri, 1).select(*_columns_from_path(), "file")
        joined_df = fetches_df.join(
            paths_df.select("page_id", "file").hint("merge"), "page_id", "left"
        )
        pages_df = _with_html(joined_df, uri).withColumn(
            "html", F.make_valid_utf8("html")
        )
    else:
        files_df = read_landed_files(spark, path, kind).select("page_id", "html")
        pages_df = fetches_df.join(files_df, "page_id", "left")
    # Empty files are not listed, so restore their empty HTML from the logged size.
    html = F.coalesce("html", F.when(F.col("html_bytes") == 0, ""))
    return pages_df.withColumn("html", html).select(schema.names)


def _columns_from_path() -> list[Column]:
    reversed_parts = F.reverse(F.split("file", "/"))
    return [
        reversed_parts[2].alias("kind"),
        F.substring_index(reversed_parts[0], ".", 1).cast("bigint").alias("page_id"),
        reversed_parts[1].try_cast("bigint").alias("crawl_id"),
    ]


def _list_files(spark: SparkSession, uri: str, levels: int) -> DataFrame:
    """List non-empty HTML files. The driver lists only ``levels`` deep, to the crawl folders."""
    driver_fs, root = open_storage(uri)
    crawl_entries = [driver_fs.get_file_info(root)]
    for _ in range(levels):
        crawl_entries = [
            child
            for entry in crawl_entries
            for child in ([entry] if entry.is_file else entries(driver_fs, entry.path))
        ]

    def walk(fs: FileSystem, entry: FileInfo) -> Iterator[str]:
        if entry.type == FileType.Directory:
            for child in entries(fs, entry.path):
                yield from walk(fs, child)
        elif entry.size and entry.path.endswith(".html"):
            yield entry.path

    def list_html_files(
        fs: FileSystem, _base_path: str, batches: Batches
    ) -> Iterator[list]:
        roots = (
            entry
            for batch in batches
            for entry in fs.get_file_info(batch["top"].to_pylist())
        )
        file_paths = (file_path for entry in roots for file_path in walk(fs, entry))
        while chunk := list(islice(file_paths, _PAGES_PER_BLOCK)):
            yield [chunk]

    paths = pa.array([entry.path for entry in crawl_entries], pa.string())
    roots_df = spark.createDataFrame(pa.table({"top": paths}))
    return map_files(
        repartition_names(roots_df, "top"), uri, list_html_files, struct(file=TEXT)
    )


def _with_html(rows: DataFrame, uri: str) -> DataFrame:
    """Add an ``html`` column with the contents of each row's ``file``, or null if it has none."""

    def read_partition(
        fs: FileSystem, _base_path: str, batches: Batches
    ) -> Iterator[list]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, file_path in enumerate(batch["file"].to_pylist(), start=1):
                if file_path is None:
                    contents.append(None)
                else:
                    with fs.open_input_file(file_path) as file:
                        contents.append(file.read())
                    buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_AT_ONCE or end == len(batch):
                    yield [*batch[end - len(contents) : end].columns, contents]
                    contents, buffered_bytes = [], 0

    schema = StructType([*rows.schema, *struct(html=BinaryType())])
    partitioned_df = repartition_names(rows, F.xxhash64(*rows.columns))
    return map_files(partitioned_df, uri, read_partition, schema).withColumn(
        "html", F.col("html").cast("string")
    )
