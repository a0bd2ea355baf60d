"""Tests for upstream reads and for what each table write mode modifies and preserves."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    lit,
    md5,
    monotonically_increasing_id,
    raise_error,
)

from tests.comparing import list_data_files, rows, small_partition_config
from tests.made_up import create_df, record
from tripmart.plans.compaction import compact
from tripmart.session import session_settings
from tripmart.sources.schemas import DATE, INT, TEXT, to_struct_type
from tripmart.sources.scratch import materialize, get_checkpoint_dir
from tripmart.sources.tables import IncompleteTableError, Table, TableSpec
from tripmart.sources.upstream import MissingColumnsError, Upstream

MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)
SPEC = TableSpec(
    "notes",
    {"id": INT, "day": DATE, "text": TEXT},
    ("id",),
    partition_by=("day",),
    cluster_by=("text",),
)
INITIAL_ROWS = [(1, MONDAY, "a"), (2, TUESDAY, ""), (3, None, None)]


@pytest.fixture
def notes(spark):
    return lambda *values: spark.createDataFrame(
        list(values), to_struct_type(SPEC.columns)
    )


@pytest.fixture
def table(warehouse, notes):
    warehouse.table(SPEC).replace(notes(*INITIAL_ROWS))
    return warehouse.table(SPEC)


@contextmanager
def failing_writes(monkeypatch):
    """Make each table write task fail on its second row, and assert that the failure is raised."""
    original_save = Table._save
    is_first_row_in_task = monotonically_increasing_id() % 2**33 == 0

    def save_and_fail(table, df, *args, **kwargs):
        original_save(
            table,
            df.filter(assert_true(is_first_row_in_task, "planted").isNull()),
            *args,
            **kwargs,
        )

    with monkeypatch.context() as patched, pytest.raises(Exception, match="planted"):
        patched.setattr(Table, "_save", save_and_fail)
        yield


def test_rows_round_trip_and_replace_drops_old_partitions(table, notes):
    assert rows(table.read()) == INITIAL_ROWS
    table.replace(notes((4, MONDAY, "d")))
    assert rows(table.read()) == [(4, MONDAY, "d")]


def test_upsert_rewrites_only_affected_partitions(table, notes):
    monday_files = list_data_files(f"{table.path}/day={MONDAY}")
    for _ in range(2):
        table.upsert(notes((2, TUESDAY, "new"), (None, None, "keyless")))
    assert rows(table.read()) == [
        (None, None, "keyless"),
        INITIAL_ROWS[0],
        (2, TUESDAY, "new"),
        INITIAL_ROWS[2],
    ]
    assert list_data_files(f"{table.path}/day={MONDAY}") == monday_files


def test_insert_missing_skips_existing_keys(table, notes):
    table.insert_missing(notes((1, MONDAY, "again"), (4, MONDAY, "d")))
    assert rows(table.read()) == [*INITIAL_ROWS, (4, MONDAY, "d")]


def test_partitions_are_cleared_when_all_rows_are_deleted(table, notes):
    table.replace_keys(notes(*INITIAL_ROWS[1:]), notes())
    assert rows(table.read()) == INITIAL_ROWS[:1]
    table.replace_where(col("day").isNotNull(), notes((5, TUESDAY, "e")))
    assert rows(table.read()) == [(5, TUESDAY, "e")]


def test_partition_read_prunes_other_partitions(table, notes):
    for path in list_data_files(f"{table.path}/day={TUESDAY}"):
        path.write_bytes(b"made-up damage, which fails any read")
    assert rows(table.read_partitions_of(notes((9, MONDAY, "x"), (9, None, "x")))) == [
        INITIAL_ROWS[0],
        INITIAL_ROWS[2],
    ]


def test_compaction_merges_only_fragmented_partitions(table, notes):
    tuesday_files = list_data_files(f"{table.path}/day={TUESDAY}")
    table.append(notes((4, MONDAY, "d"), (5, None, "e")))
    rows_before = rows(table.read())
    assert rows(compact(table), "day", "files") == [(None, 2), (MONDAY, 2)]
    assert rows(table.read()) == rows_before
    assert len(list_data_files(table.path)) == 3 and tuesday_files < list_data_files(
        table.path
    )


def test_failed_partition_write_preserves_existing_rows(table):
    with pytest.raises(Exception, match="planted"):
        table.replace_partitions(
            table.read().withColumn("text", raise_error("planted").cast("string"))
        )
    assert rows(table.read()) == INITIAL_ROWS


@pytest.mark.parametrize(
    "spec",
    [SPEC, replace(SPEC, partition_by=(), cluster_by=())],
    ids=["by day", "plain"],
)
def test_replace_failing_mid_write_preserves_existing_rows(
    warehouse, notes, monkeypatch, spec
):
    table = warehouse.table(spec)
    for existing_rows in (INITIAL_ROWS[:1], INITIAL_ROWS[1:], INITIAL_ROWS):
        table.replace(notes(*existing_rows))
        with failing_writes(monkeypatch):
            table.replace(notes(*[(row_id, MONDAY, "lost") for row_id in range(50)]))
        assert rows(warehouse.read(spec)) == existing_rows


def test_open_reader_keeps_its_snapshot_after_replace(table, notes):
    snapshot_df = table.read()
    table.replace(notes((4, MONDAY, "d")))
    assert rows(snapshot_df) == INITIAL_ROWS


def test_compaction_respects_target_file_size_and_is_safe_to_interrupt(
    table, notes, monkeypatch
):
    for row_id in range(4, 8):
        table.append(notes((row_id, MONDAY, "d")))
    rows_before = rows(table.read())
    size = sum(
        path.stat().st_size for path in list_data_files(f"{table.path}/day={MONDAY}")
    )
    assert compact(table, size // 5).isEmpty()
    assert rows(compact(table, size // 2 + 1), "day", "files", "bytes") == [
        (MONDAY, 5, size)
    ]
    assert (
        len(list_data_files(f"{table.path}/day={MONDAY}")) <= 2
        and rows(table.read()) == rows_before
    )

    table.append(notes((8, MONDAY, "d")))
    rows_before = rows(table.read())
    with failing_writes(monkeypatch):
        compact(table)
    assert rows(table.read()) == rows_before and compact(table).isEmpty()
    assert (
        len(list_data_files(f"{table.path}/day={MONDAY}")) == 1
        and rows(table.read()) == rows_before
    )


@pytest.mark.parametrize("write", [Table.append, Table.upsert])
def test_compaction_crash_during_partition_swap_does_not_lose_or_duplicate_rows(
    table, notes, monkeypatch, write
):
    def truncate_partition_and_fail(*_, **__):
        notes().drop("day").write.mode("overwrite").parquet(
            f"{table.path}/day={MONDAY}"
        )
        raise OSError("planted")

    table.append(notes((4, MONDAY, "d"), (5, None, "e")))
    rows_before = rows(table.read())
    with monkeypatch.context() as patched, pytest.raises(OSError, match="planted"):
        patched.setattr(Table, "_save", truncate_partition_and_fail)
        compact(table)
    assert rows(table.read()) == rows_before
    assert rows(table.read_partitions_of(notes(INITIAL_ROWS[0])), "id") == [(1,), (4,)]

    write(table, notes((6, MONDAY, "f")))
    raw_parquet_df = table.spark.read.schema(to_struct_type(SPEC.columns)).parquet(
        table.path
    )
    assert (
        rows(table.read())
        == rows(raw_parquet_df, *SPEC.columns)
        == [*rows_before, (6, MONDAY, "f")]
    )


def test_slice_read_returns_only_matching_slices_including_null(warehouse, notes):
    table = warehouse.table(replace(SPEC, cluster_by=(), slice_by="id"))
    table.replace(
        notes(
            (1, MONDAY, "a"), (2, MONDAY, "b"), (None, MONDAY, "c"), (1, TUESDAY, "d")
        )
    )
    assert rows(table.read_slices_of(notes((1, MONDAY, ""))), "text") == [("a",)]
    assert rows(table.read_slices_of(notes((None, MONDAY, ""))), "text") == [("c",)]
    assert table.read_slices_of(notes()).isEmpty()


def test_uncommitted_table_is_never_read_or_appended_to(table, notes):
    Path(table.path, "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        table.read()
    table.insert_missing(notes(INITIAL_ROWS[0]))
    assert rows(table.read()) == INITIAL_ROWS[:1]


def test_skewed_partition_is_written_as_multiple_sorted_files(spark, warehouse):
    skewed_df = spark.range(50_000, numPartitions=8).withColumns(
        {"day": lit(MONDAY), "text": md5(F.hex("id"))}
    )
    with session_settings(spark, small_partition_config("256k")):
        warehouse.table(SPEC).replace(skewed_df)
    texts_per_file = [
        pq.read_table(path)["text"].to_pylist()
        for path in list_data_files(warehouse.root)
    ]
    assert len(texts_per_file) > 1 and all(
        texts == sorted(texts) for texts in texts_per_file
    )


def test_missing_upstream_column_raises(spark, tmp_path):
    create_df(spark, "trip_records", [record()]).drop("extra").write.parquet(
        f"{tmp_path}/trip_records.parquet"
    )
    with pytest.raises(MissingColumnsError, match="extra"):
        Upstream(spark, str(tmp_path)).trips()


def test_upstream_doubles_are_cast_and_nan_becomes_null(spark, tmp_path):
    doubles = {
        "trip_distance": lit(float("nan")),
        "fare_amount": lit(7.1),
        "passenger_count": lit(2.0),
    }
    create_df(spark, "trip_records", [record()]).withColumns(doubles).write.parquet(
        f"{tmp_path}/trip_records.parquet"
    )
    assert rows(Upstream(spark, str(tmp_path)).trips(), *doubles) == [
        (None, Decimal("7.10"), 2)
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))
