"""Tests that streaming results are independent of delivery order and restarts."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, list_data_files, rows, run_sql
from tests.made_up import NOON, create_df, record
from tripmart.definitions import load_definition
from tripmart.models.layers import Layers
from tripmart.models.star import ZONE_DIMENSION
from tripmart.session import session_settings
from tripmart.sources.upstream import Upstream
from tripmart.streaming.ingest import LIVE_TRIPS
from tripmart.streaming.jobs import STREAM_JOBS, create_job
from tripmart.streaming.runner import replay, start

DEFINITIONS = {
    "messages": "stream_ingest_messages",
    "trips": "stream_stage_trips_upsert",
    "labels": "stream_enrich_trips",
    "daily-metrics": "stream_daily_metrics",
    "demand": "stream_zone_demand_windows",
    "spells": "stream_pickup_sessions",
    "quality": "stream_quality_monitor",
    "silences": "stream_feed_silences",
    "reversals": "stream_reversal_alerts",
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_is_unaffected_by_event_order_and_batch_replay(
    spark, warehouse, awkward, tmp_path, monkeypatch, name
):
    warehouse.table(ZONE_DIMENSION).replace(Layers(spark, awkward).zones())
    events = pq.read_table(
        f"{awkward}/{'trip_messages' if name == 'messages' else 'trip_feed'}.parquet"
    )
    shuffled = events.take(random.Random(0).sample(range(len(events)), len(events)))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = create_job(name, warehouse)
    original_store = type(job).store

    def crash_before_commit(self, batch_df):
        original_store(self, batch_df)
        raise InterruptedError("planted crash")

    pq.write_table(shuffled[: len(events) // 2], input_dir / "first.parquet")
    start(job, str(input_dir)).awaitTermination()
    pq.write_table(shuffled[len(events) // 2 :], input_dir / "second.parquet")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="planted crash"
    ):
        patched.setattr(type(job), "store", crash_before_commit)
        start(job, str(input_dir)).awaitTermination()
    resumed_query = start(job, str(input_dir))
    resumed_query.awaitTermination()

    assert [progress.batchId for progress in resumed_query.recentProgress] == [1]
    assert_same_rows(job.result(), run_sql(load_definition(DEFINITIONS[name]), awkward))


def test_small_state_uses_fewer_state_stores_than_shuffle_partitions(
    spark, warehouse, awkward
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        replay(
            create_job("silences", warehouse),
            Upstream(spark, awkward).feed(),
            batches=1,
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    assert (
        len(list(Path(warehouse.root, "checkpoints/silences/state/0").glob("[0-9]*")))
        == 4
    )


def process_batch(job, trips: dict[int, dict]) -> None:
    events = [
        trip | {"feed_id": feed_id, "received_at": trip["dropoff_datetime"]}
        for feed_id, trip in trips.items()
    ]
    job.store(job.transform(create_df(job.warehouse.spark, "trip_feed", events)))


def test_upsert_rewrites_only_partitions_with_superseded_trips(warehouse):
    job = create_job("trips", warehouse)
    table = warehouse.table(LIVE_TRIPS)
    first_trip = record()
    second_trip = record(NOON + timedelta(days=1))
    process_batch(job, {1: first_trip, 2: second_trip})
    files = list_data_files(table.path)
    process_batch(job, {1: first_trip, 3: second_trip | {"fare_amount": 11}})
    assert list_data_files(table.path) == files
    process_batch(job, {4: record(minutes=5)})
    assert list_data_files(table.path) > files
    files = list_data_files(table.path)
    process_batch(job, {5: record(minutes=6), 6: second_trip | {"fare_amount": 9}})
    assert {path.parent.name for path in files - list_data_files(table.path)} == {
        "pickup_date=2023-03-16"
    }
    assert rows(job.result(), "fare_amount") == [(9,), (10,), (10,), (10,)]


@pytest.mark.parametrize(
    "name", ["daily-metrics", "demand", "spells", "quality", "reversals"]
)
def test_micro_batch_pushes_down_hour_filter_to_table_scans(
    spark, warehouse, awkward, written_plans, name
):
    warehouse.table(ZONE_DIMENSION).replace(Layers(spark, awkward).zones())
    job = create_job(name, warehouse)
    process_batch(job, {hour: record(NOON.replace(hour=hour)) for hour in range(20)})
    written_plans.clear()
    process_batch(job, {50: record(minutes=5), 51: record(total_amount=-12)})
    table_pattern = "stg_trips|_pickups|judged_deliveries|payments"
    scans = re.findall(
        rf"FileScan .*(?:{table_pattern})/.*PushedFilters: \[(.*?)\], Read",
        "\n".join(written_plans),
    )
    assert scans and all("EqualTo(hour,466356)" in filters for filters in scans)
