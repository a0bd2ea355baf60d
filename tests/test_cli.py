"""End-to-end tests of the warehouse lifecycle through the CLI."""

import shutil

import pytest

from tests.comparing import assert_same_rows, list_data_files, rows, run_sql
from tests.made_up import CLEAN_ZONES, record, write_upstream
from tripmart.cli import main
from tripmart.definitions import load_definition
from tripmart.models.aggregates import (
    DAILY_METRICS,
    ZONE_PERFORMANCE,
    daily_metrics,
    zone_performance,
)
from tripmart.models.star import FACT
from tripmart.plans.building import build_models, read_upstream_sources
from tripmart.plans.corrections import read_corrected_fact
from tripmart.sources.raw import RAW_FILE_TRIPS
from tripmart.sources.upstream import Upstream
from tripmart.streaming.ingest import MessageIngestion


@pytest.fixture
def tripmart(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root])


def test_load_build_maintain_and_report(spark, tripmart, warehouse, awkward, tmp_path):
    assert tripmart("load", "--upstream", awkward) == 0
    assert tripmart("run") == 0
    assert_same_rows(
        warehouse.read(DAILY_METRICS),
        run_sql(load_definition("load_and_build_year"), awkward),
    )
    assert tripmart("check") == 1

    tripmart("load", "--upstream", awkward, "--year", "2022", "--keep-other-years")
    tripmart("backfill", "--start", "1969-01-01", "--end", "2024-01-01")
    assert_same_rows(
        warehouse.read(FACT), run_sql(load_definition("fct_trips"), awkward)
    )

    tripmart("revise-zones", "--source", f"{awkward}/zone_revisions.parquet")
    main(
        [
            "query",
            "revenue_by_borough_as_of",
            "--source",
            warehouse.root,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        run_sql(load_definition("revenue_by_borough_as_of"), awkward),
    )

    tripmart("merge", "--source", f"{awkward}/trip_feed.parquet")
    tripmart("correct", "--source", f"{awkward}/trip_corrections.parquet")
    tripmart("refresh")
    assert rows(warehouse.read(DAILY_METRICS)) == rows(
        daily_metrics(warehouse.read(FACT))
    )
    assert rows(warehouse.read(ZONE_PERFORMANCE)) == rows(
        zone_performance(warehouse.read(FACT))
    )


def test_update_is_idempotent_and_refreshes_aggregates(tripmart, warehouse, awkward):
    build_models(warehouse, read_upstream_sources(Upstream(warehouse.spark, awkward)))
    for _ in range(2):
        tripmart(
            "update",
            "--upstream",
            awkward,
            "--start",
            "2023-03-01",
            "--end",
            "2023-12-18",
        )
        assert_same_rows(
            read_corrected_fact(warehouse),
            run_sql(load_definition("update_all_marts"), awkward),
        )
    assert rows(warehouse.read(DAILY_METRICS)) == rows(
        daily_metrics(warehouse.read(FACT))
    )
    assert rows(warehouse.read(ZONE_PERFORMANCE)) == rows(
        zone_performance(warehouse.read(FACT))
    )


def test_files_and_streams_are_loaded_and_compacted(
    tripmart, warehouse, awkward, tmp_path
):
    csv_dir = tmp_path / "files"
    stream_dir = tmp_path / "inbox"
    for folder in (csv_dir, stream_dir):
        folder.mkdir()
    for month in (1, 2):
        (csv_dir / f"trips_2023-0{month}.csv").write_text(
            f"vendor_id,pickup_datetime\n{month},2023-01-05 10:00:00\n"
        )
        tripmart("load-files", "--source", str(csv_dir))
    shutil.copy(f"{awkward}/trip_messages.parquet", stream_dir)
    tripmart("stream", "messages", "--source", str(stream_dir))
    tripmart("compact")
    assert rows(warehouse.read(RAW_FILE_TRIPS), "vendor_id", "data_file_month") == [
        ("1", 1),
        ("2", 2),
    ]
    assert len(list_data_files(warehouse.table(RAW_FILE_TRIPS).path)) == 1
    assert_same_rows(
        MessageIngestion(warehouse).result(),
        run_sql(load_definition("stream_ingest_messages"), awkward),
    )


def test_exit_code_reflects_data_quality_and_freshness(
    tripmart, warehouse, tmp_path, capsys
):
    tripmart(
        "load",
        "--upstream",
        write_upstream(
            tmp_path / "clean", trip_records=[record()], zone_lookup=CLEAN_ZONES
        ),
    )
    assert tripmart("build") == 0
    assert tripmart("check", "--suite", "relationships") == 0
    assert tripmart("merge", "--source", f"{warehouse.root}/raw/trips") == 0
    assert tripmart("failures", "--of", "fct_trips", "unique", "trip_id") == 0
    assert tripmart("freshness", "--at", "2023-03-17 12:00") == 0
    assert "warn" in capsys.readouterr().out
    assert tripmart("freshness") == 1
