"""Tests for reloading data, gating builds on quality checks, and resuming interrupted builds."""

import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.comparing import (
    list_data_files,
    get_expected_result,
    get_physical_plan,
    rows,
)
from tests.made_up import record, make_sources, write_upstream, make_zone
from tripmart.models.aggregates import DAILY_METRICS
from tripmart.models.star import FACT
from tripmart.plans import building, loading, queries
from tripmart.plans.catalog import ZONE_RELATIONSHIPS, resolve_model_dependencies
from tripmart.plans.gating import resolve_build_order, build_with_quality_gates
from tripmart.plans.restarting import build_or_resume, summarize_built_tables
from tripmart.quality.checks import Relationship
from tripmart.sources.raw import RAW_TRIPS
from tripmart.sources.tables import Table
from tripmart.sources.upstream import Upstream


def test_reloading_year_drops_its_stale_days_and_keeps_other_years(
    spark, warehouse, tmp_path
):
    shared_day = datetime(2022, 12, 31)
    stale_day = datetime(2022, 6, 1)
    records = [
        record(shared_day),
        record(shared_day, data_file_year=2022),
        record(stale_day, data_file_year=2022),
    ]
    original = Upstream(spark, write_upstream(tmp_path / "first", trip_records=records))
    restated = Upstream(
        spark, write_upstream(tmp_path / "restated", trip_records=[records[1]] * 2)
    )
    for upstream, year in ((original, 2022), (original, 2023), (restated, 2022)):
        loading.load_trips(upstream, warehouse, year, keep_other_years=True)
    stored_rows = rows(warehouse.read(RAW_TRIPS), "pickup_day", "data_file_year")
    assert stored_rows == [(date(2022, 12, 31), year) for year in (2022, 2022, 2023)]


def test_builds_model_with_dependencies_and_registers_views(spark, warehouse):
    assert [model.name for model in resolve_model_dependencies("dim_zones")] == [
        "stg_zones",
        "dim_zones",
    ]
    building.build_models(
        warehouse,
        make_sources(spark, [record()]),
        resolve_model_dependencies("trips_enriched"),
    )
    joined_df = spark.sql(
        "SELECT pickup_zone_name FROM trips_enriched JOIN stg_trips USING (vendor_id)"
    )
    assert rows(joined_df) == [("Harbour",)]


def test_failed_check_leaves_downstream_tables_unchanged(spark, warehouse):
    assert set(
        rows(
            build_with_quality_gates(warehouse, make_sources(spark, [record()])),
            "status",
        )
    ) == {("pass",)}
    daily_files = list_data_files(warehouse.table(DAILY_METRICS).path)
    report = build_with_quality_gates(
        warehouse, make_sources(spark, [record(), record(minutes=5, tip_amount=-1)])
    )
    assert rows(report.where("status <> 'pass'")) == [
        ("agg_daily_trip_metrics", "skipped", None, None, None),
        ("agg_zone_performance", "skipped", None, None, None),
        ("fct_trips", "fail", 2, 1, 0),
    ]
    assert warehouse.read(FACT).count() == 2
    assert list_data_files(warehouse.table(DAILY_METRICS).path) == daily_files


def test_orphan_rows_block_downstream_models_and_can_be_listed(spark, warehouse):
    records = [record(), record(pickup_location_id="01", dropoff_location_id="9")]
    sources = make_sources(
        spark,
        records,
        [
            make_zone("1", "A", "Queens"),
            make_zone("2", "B", "Queens"),
            make_zone(None, "C", "Queens"),
        ],
    )
    assert rows(build_with_quality_gates(warehouse, sources, ZONE_RELATIONSHIPS)) == [
        ("agg_daily_trip_metrics", "skipped", None, None, None),
        ("agg_zone_performance", "skipped", None, None, None),
        ("dim_zones", "pass", 3, 0, 0),
        ("fct_trips", "fail", 2, 2, 2),
        ("stg_trips", "pass", 2, 0, 0),
        ("stg_zones", "pass", 3, 0, 0),
        ("trips_enriched", "pass", 2, 0, 0),
    ]
    model_dfs = building.open_models(
        warehouse, sources, resolve_model_dependencies("dim_zones", "fct_trips")
    )
    orphans_df = building.get_check_failures(
        model_dfs,
        "fct_trips",
        "relationships",
        "pickup_location_id",
        ZONE_RELATIONSHIPS,
    )
    assert orphans_df.columns == list(FACT.columns) and rows(
        orphans_df, "pickup_location_id"
    ) == [("01",)]


def test_relationship_to_later_model_is_checked_before_building_dependents(
    spark, warehouse
):
    suite = {"stg_trips": [Relationship("pickup_location_id", "dim_zones", "zone_id")]}
    report = build_with_quality_gates(
        warehouse, make_sources(spark, [record(pickup_location_id="9")]), suite
    )
    built_models = rows(report.where("status <> 'skipped'"), "model_name", "status")
    assert built_models == [
        ("dim_zones", "pass"),
        ("stg_trips", "fail"),
        ("stg_zones", "pass"),
    ]
    downstream_suite = {
        "fct_trips": [
            Relationship("pickup_location_id", "agg_zone_performance", "zone_id")
        ]
    }
    assert [model.name for model in resolve_build_order(downstream_suite)][-2:] == [
        "agg_zone_performance",
        "agg_daily_trip_metrics",
    ]


@pytest.mark.parametrize(
    "build", [queries.check_all_models, queries.build_with_check_gates]
)
def test_build_with_checks_deduplicates_trips_once(
    spark, tmp_path, written_plans, build
):
    build(
        spark,
        write_upstream(
            tmp_path,
            trip_records=[record()],
            zone_lookup=[make_zone("1", "A", "Queens")],
        ),
    )
    plans = [
        *written_plans,
        *(
            get_physical_plan(spark.table(view))
            for view in ("stg_trips", "trips_enriched")
        ),
    ]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(pickup_datetime", "".join(plans)))
        == 1
    )


def test_get_check_failures_returns_invalid_values(spark, warehouse):
    model_dfs = building.build_models(
        warehouse,
        make_sources(spark, [], [make_zone("1", "A", "queens")]),
        resolve_model_dependencies("dim_zones"),
    )
    assert rows(
        building.get_check_failures(
            model_dfs, "dim_zones", "accepted_values", "borough"
        )
    ) == [("queens", 1)]


def test_every_failure_is_stored_with_its_row_or_value(spark, awkward):
    details_df = queries.check_failure_details(spark, awkward)
    report = (
        get_expected_result("check_all_models", awkward)
        .query("failures > 0")
        .drop(columns="status")
    )
    assert rows(details_df.groupBy(*report.columns[:3]).count()) == sorted(
        report.itertuples(index=False)
    )
    negative_amount_trip_ids = {
        json.loads(failure_json)["trip_id"]
        for (failure_json,) in rows(
            details_df.where("column_name = 'amounts'"), "failure"
        )
    }
    assert negative_amount_trip_ids == set(
        get_expected_result("check_non_negative_amounts", awkward).trip_id
    )


def test_data_dictionary_documents_and_profiles_every_column(spark, awkward):
    data_dictionary = (
        queries.model_column_catalog(spark, awkward).toPandas().set_index("column_name")
    )
    assert data_dictionary.meaning.notna().all()
    for model_name, columns in data_dictionary.groupby("model_name"):
        assert (
            columns.null_count.to_dict()
            == get_expected_result(model_name, awkward).isna().sum().to_dict()
        )
    entry = data_dictionary.query("model_name == 'fct_trips'").loc["total_amount"]
    assert (entry.column_no, entry.data_type, entry.checks) == (
        31,
        "double",
        "not_null,non_negative",
    )


def test_resumed_build_skips_completed_tables_and_rebuilds_stale_ones(
    spark, warehouse, monkeypatch
):
    build_or_resume(warehouse, make_sources(spark, [record()]))
    updated_sources = make_sources(spark, [record(), record(datetime(2023, 5, 1))])
    original_replace = Table.replace

    def fail_before_commit(table, df):
        original_replace(table, df)
        if table.spec is DAILY_METRICS:
            Path(table.path, "_SUCCESS").unlink()
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_before_commit)
        build_or_resume(warehouse, updated_sources)
    fact_files = list_data_files(warehouse.table(FACT).path)

    build_or_resume(warehouse, updated_sources)
    assert list_data_files(warehouse.table(FACT).path) == fact_files
    assert rows(summarize_built_tables(warehouse)) == [
        ("agg_daily_trip_metrics", 2, 2, 24),
        ("agg_zone_performance", 2, 1, 24),
        ("dim_zones", 1, 2, None),
        ("fct_trips", 1, 2, 24),
    ]
