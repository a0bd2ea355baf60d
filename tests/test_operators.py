"""Tests for the generic operators against brute-force results on small, seeded inputs."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, md5, when

from tests.comparing import rows
from tripmart.operators.dedup import drop_first, keep_first, keep_last
from tripmart.operators.joins import diff_by_key, join_null_safe, look_up, find_orphans
from tripmart.operators.quantiles import median, percentile, value_counts
from tripmart.operators.ranking import share_of_total, top_k
from tripmart.operators.sampling import stratified_sample_by_hash
from tripmart.operators.timeline import merge_spans, with_nearby_sums, with_next_event


def test_dedup_keeps_one_row_per_key_with_nulls_lowest_and_deterministic_ties(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, "y"),
            ("a", 1, "x"),
            ("a", 2, "a"),
            (None, 5, "p"),
            (None, None, "q"),
        ],
        "k string, n int, s string",
    )
    assert rows(keep_first(df, ["k"], ["n"])) == [(None, None, "q"), ("a", 1, "x")]
    assert rows(keep_last(df, ["k"], ["n"])) == [(None, 5, "p"), ("a", 2, "a")]


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_and_drop_first_are_complementary(spark, partitions):
    rng = random.Random(partitions)
    values = [
        (rng.choice(["hot", "hot", None, str(rng.random())]), rng.choice([None, 1, 2]))
        for _ in range(200)
    ]
    df = spark.createDataFrame(values, "k string, n int").repartition(partitions)
    assert Counter(
        rows(keep_first(df, ["k"], ["n"])) + rows(drop_first(df, ["k"], ["n"]))
    ) == Counter(values)


def test_lookup_keeps_unmatched_rows_and_only_null_safe_join_matches_nulls(spark):
    fact_df = spark.createDataFrame([("1",), ("01",), (None,)], "id string")
    dim_df = spark.createDataFrame(
        [("1", "one"), (None, "none")], "id string, name string"
    )
    assert rows(look_up(fact_df, "id", dim_df, "id", {"name": "label"})) == [
        (None, None),
        ("01", None),
        ("1", "one"),
    ]
    assert rows(join_null_safe(fact_df, dim_df, ["id"])) == [
        (None, "none"),
        ("1", "one"),
    ]
    assert rows(find_orphans(fact_df, "id", dim_df, "id")) == [("01",)]


def test_diff_by_key_lists_changed_columns(spark):
    before_df = spark.createDataFrame(
        [(1, None, 0), (2, None, 0), (3, 0, 0)], "id int, z int, a int"
    )
    after_df = spark.createDataFrame(
        [(1, None, 0), (2, 0, 1), (4, None, None)], "id int, z int, a int"
    )
    changes = rows(
        diff_by_key(before_df, after_df, "id"), "id", "change_type", "changed_columns"
    )
    assert changes == [(2, "changed", "a,z"), (3, "removed", None), (4, "added", None)]


def test_top_k_preserves_share_of_group_total(spark):
    df = spark.createDataFrame(
        [(None, 5), (None, 3), (None, 2), (1, 0)], "k int, v int"
    )
    top_df = top_k(
        df.withColumn("share", share_of_total("v", ["k"])), ["k"], [desc("v")], 2
    )
    assert rows(top_df) == [(None, 3, 0.3, 2), (None, 5, 0.5, 1), (1, 0, None, 1)]


def test_quantiles_are_exact_for_every_group_size(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randint(0, 9) for _ in range(size)) for size in range(1, 42)
    }
    df = spark.createDataFrame(
        [(size, value) for size in groups for value in groups[size]], "k int, v int"
    )
    actual_df = (
        value_counts(df, ["k"], "v")
        .groupBy("k")
        .agg(percentile("v", 25), percentile("v", 90), median("v"))
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (
            size,
            values[math.ceil(size / 4) - 1],
            values[math.ceil(size * 90 / 100) - 1],
            statistics.median(values),
        )
        for size, values in groups.items()
    ]


@pytest.fixture(scope="module")
def moments():
    rng = random.Random(3)
    return sorted(
        {
            (rng.choice("ab"), rng.randint(-400, 400), rng.random() < 0.4)
            for _ in range(400)
        }
    )


def test_next_event_is_found_across_time_buckets(spark, moments):
    df = spark.createDataFrame(moments, "k string, t bigint, event boolean")
    assert rows(with_next_event(df, ["k"], "t", col("event"), within=7)) == [
        (
            key,
            ts,
            is_event,
            min(
                (t for k, t, e in moments if e and k == key and 0 <= t - ts <= 7),
                default=None,
            ),
        )
        for key, ts, is_event in moments
    ]


def test_nearby_sums_span_time_buckets(spark, moments):
    df = spark.createDataFrame(moments, "k string, t bigint, event boolean")
    assert rows(
        with_nearby_sums(df, ["k"], "t", {"events": when(col("event"), 1)}, reach=3)
    ) == [
        (
            key,
            ts,
            is_event,
            sum(e for k, t, e in moments if k == key and abs(t - ts) <= 3),
        )
        for key, ts, is_event in moments
    ]


def test_merge_spans_gap_is_inclusive(spark):
    spans = [
        ("a", 0, 50, 2),
        ("a", 10, 20, 1),
        ("a", 55, 60, 1),
        ("a", 66, 66, 1),
        ("b", 61, 61, 1),
    ]
    df = spark.createDataFrame(
        spans, "k string, first bigint, last bigint, events bigint"
    )
    assert rows(merge_spans(df, ["k"], gap=5)) == [
        ("a", 0, 60, 4),
        ("a", 66, 66, 1),
        ("b", 61, 61, 1),
    ]


def test_stratified_sample_selects_exactly_the_lowest_ids_of_skewed_stratum(spark):
    df = spark.range(30_003).select(
        when(col("id") < 2, "rare").alias("k"), md5(F.hex("id")).alias("id")
    )
    hot_ids = [row_id for _, row_id in rows(df.filter("k IS NULL"))]
    sample = rows(stratified_sample_by_hash(df, ["k"], "id", one_in=100))
    assert sample[:-1] == [(None, row_id, 30_001 / 301) for row_id in hot_ids[:301]]
    assert sample[-1] == (*rows(df.filter("k = 'rare'"))[0], 2.0)
