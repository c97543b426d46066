"""Tests for tables, job checkpoints and scratch storage."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chipledger import schemas
from chipledger.session import run_concurrently
from chipledger.sources import scratch
from chipledger.sources.inputs import read_input
from chipledger.sources.progress import JobCheckpoint
from chipledger.sources.storage import Folder
from chipledger.sources.tables import Table, TableNotEmptyError
from chipledger.sources.warehouse import Warehouse
from tests.support.frames import (
    create_df,
    settings,
    collect_sorted_tuples,
    write_tables,
)
from tests.support.stops import stopped_at


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "names", schemas.MODEL_NAMES_SCHEMA)


def names(spark, *model_ids):
    return create_df(
        spark,
        schemas.MODEL_NAMES_SCHEMA,
        [(model_id, f"name {model_id}") for model_id in model_ids],
    )


def ids(df):
    return [model_id for model_id, _ in collect_sorted_tuples(df)]


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().schema == schemas.MODEL_NAMES_SCHEMA
    assert table.read().isEmpty()


def test_corrupt_table_raises_despite_ignore_corrupt_files(spark, table):
    write_result = table.append(names(spark, 1))
    Path(write_result.paths[0], "damaged.parquet").write_text(
        "made-up damage, not Parquet"
    )
    ignore_corrupt_conf = {"spark.sql.files.ignoreCorruptFiles": "true"}
    with settings(spark, ignore_corrupt_conf), pytest.raises(
        Exception, match="damaged.parquet"
    ):
        table.read().count()


def test_unmanaged_files_raise_on_read(spark, table):
    names(spark, 1).write.parquet(table.path)
    with pytest.raises(OSError, match="not an edition"):
        table.read()


@pytest.mark.parametrize("mode", [(), ("fail",), ("overwrite",)])
def test_default_and_unknown_write_modes_require_empty_table(spark, table, mode):
    table.create()
    table.write(names(spark, 1), *mode)
    with pytest.raises(TableNotEmptyError):
        table.write(names(spark, 2), *mode)
    assert ids(table.read()) == [1]


def test_table_can_be_replaced_by_rows_read_from_it(spark, table):
    table.write(names(spark, 1, 2), "append")
    table.write(names(spark, 2), "append")
    snapshot_df = table.read()
    write_result = table.write(snapshot_df.where("cpu_model_id = 2"), "replace")
    assert ids(table.read()) == [2, 2]
    assert ids(snapshot_df) == [1, 2, 2]
    assert table.paths() == write_result.paths


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(names(spark, 1))
    failing_df = names(spark, 2, 3).where(
        F.assert_true(F.col("cpu_model_id") < 3).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        write(table, failing_df)
    assert ids(table.read()) == [1]
    table.append(names(spark, 4))
    assert ids(table.read()) == [1, 4]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_uncommitted_files_are_not_read(spark, table, write):
    table.append(names(spark, 1))
    with stopped_at(Folder, "move_in"):
        write(table, names(spark, 2))
    # Simulate staging files orphaned by a killed process.
    names(spark, 3).write.parquet(
        f"{table.path}/_draft-killed/new/part=main.0/write=killed"
    )
    assert ids(table.read()) == [1]


def test_replacing_part_preserves_seed_data_and_other_parts(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", cpu_model_names=[(1, "seeded")])
    table = Warehouse.branch(spark, source_dir).model_names
    unchanged_paths = [*table.paths(), *table.append(names(spark, 2)).paths]
    table.write_part(names(spark, 3, 4), "own", replace=False)
    table.write_part(names(spark, 5), "own", replace=False)
    table.write_part(
        table.read(["own"]).where("cpu_model_id <> 4"), "own", replace=True
    )
    assert ids(table.read()) == [1, 2, 3, 5]
    assert table.paths()[:-1] == unchanged_paths


def test_replacing_part_after_full_replace_does_not_restore_seed_data(spark, tmp_path):
    table = Warehouse(
        spark, write_tables(tmp_path, cpu_model_names=[(1, "seeded")])
    ).model_names
    table.replace(names(spark, 2))
    table.write_part(names(spark, 3), "main", replace=True)
    assert ids(table.read()) == [3]


def test_compaction_merges_only_fragmented_months_and_tracks_possible_duplicates(
    spark, warehouse
):
    def append_months(*months, **options):
        rows = [{"uploaded": datetime(2025, month, 1)} for month in months]
        return warehouse.results.append(
            create_df(spark, schemas.RESULTS_SCHEMA, rows), **options
        )

    january_path = append_months(1, 2, distinct=True).paths[0]
    append_months(2)
    assert [warehouse.results.compact() for _ in range(2)] == [2, 0]
    assert warehouse.results.read().count() == 3
    assert warehouse.results.paths()[:-1] == [january_path]
    assert warehouse.results.unchecked_months() == ["2025-02"]


def test_directory_listings_stay_bounded_after_thousands_of_writes(
    spark, table, tmp_path
):
    (first_path,) = table.append(names(spark, 1).coalesce(1)).paths
    for i in range(1999):
        shutil.copytree(first_path, f"{first_path}-{i}")
    assert table.compact() == 2000
    for step in range(5):
        table.replace(table.read())
        JobCheckpoint(spark, tmp_path / "progress").save(offset=step)

    assert len(table.paths()) == 1 and table.read().count() == 2000
    assert Folder(spark, table.path).names() == [
        "_earlier",
        "rows.3",
        "rows.4",
        "rows.5",
    ]
    assert Folder(spark, tmp_path / "progress").names() == ["000005.json", "_earlier"]


def test_branch_and_source_writes_are_isolated(spark, tmp_path):
    source = Warehouse(
        spark, write_tables(tmp_path / "source", cpu_model_names=[(1, "a")])
    )
    source.model_names.append(names(spark, 2))
    branch = Warehouse.branch(spark, source.root, tmp_path / "a branch")
    source.model_names.replace(names(spark, 3))
    branch.model_names.append(names(spark, 4))
    assert ids(read_input(spark, source.root, "cpu_model_names")) == [3]
    assert ids(read_input(spark, branch.root, "cpu_model_names")) == [1, 2, 4]
    with pytest.raises(FileExistsError):
        Warehouse.branch(spark, source.root, branch.root)


def test_seed_table_supports_hive_style_partitioning(spark, tmp_path):
    seed_path = str(tmp_path / "cpu_model_names.parquet")
    names(spark, 1, 2).write.partitionBy("cpu_model").parquet(seed_path)
    table = Warehouse(spark, tmp_path).model_names
    table.append(names(spark, 3))
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        names(spark, 1, 2, 3)
    )


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_input(spark, tmp_path, "search_pages")
    with pytest.raises(FileNotFoundError):
        Warehouse.branch(spark, tmp_path / "mistyped")


def test_checkpoint_persists_across_instances_until_cleared(spark, tmp_path):
    JobCheckpoint(spark, tmp_path).save(offset=20)
    JobCheckpoint(spark, tmp_path).freeze("input", lambda: names(spark, 1))
    checkpoint = JobCheckpoint(spark, tmp_path)
    assert checkpoint.offset() == 20
    assert ids(checkpoint.freeze("input", lambda: names(spark, 2))) == [1]
    checkpoint.clear()
    assert checkpoint.offset() == 0
    assert ids(checkpoint.freeze("input", lambda: names(spark, 2))) == [2]


@pytest.mark.parametrize(
    "damage", [b"", b"{", b"[3]", b"\xff", b'{"offset": "3"}', b'{"offset": -3}']
)
def test_invalid_checkpoint_falls_back_to_offset_zero(spark, tmp_path, damage):
    (tmp_path / "000001.json").write_bytes(damage)
    assert JobCheckpoint(spark, tmp_path).offset() == 0


def test_checkpoint_corrupted_after_save_falls_back_to_offset_zero(spark, tmp_path):
    JobCheckpoint(spark, tmp_path).save(offset=20)
    (tmp_path / "000001.json").write_text('{"offset": 99}')
    assert JobCheckpoint(spark, tmp_path).offset() == 0


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    scratch_root = Path(scratch.get_scratch_root(spark))
    unscoped_df = scratch.materialize(names(spark, 1))
    paths_before = set(scratch_root.iterdir())
    with scratch.scratch_scope():
        run_concurrently(spark, *[lambda: scratch.materialize(unscoped_df)] * 2)
        assert len(set(scratch_root.iterdir()) - paths_before) == 2
    assert set(scratch_root.iterdir()) == paths_before
    assert ids(unscoped_df) == [1]


def test_cluster_requires_shared_scratch_directory():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_scratch_root(make_fake_session("local[2]")).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(make_fake_session(master))
