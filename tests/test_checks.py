"""Each data quality check detects invalid data and reports a count that matches the failures it lists."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.comparing import rows
from tests.made_up import NOON, create_df, record
from tripmart.plans.catalog import MODELS
from tripmart.quality.checks import (
    AcceptedValues,
    NonNegative,
    NotNull,
    Unique,
    run_checks,
)
from tripmart.quality.freshness import check_freshness

INVALID_ROWS = [
    ("a", -1, None),
    ("a", 0, -1),
    ("a", -1, -1),
    ("B", 0, 0),
    ("b", None, 1),
    (None, 1, 1),
    (None, 1, 2),
]


@pytest.mark.parametrize(
    "check, failing",
    [
        (NotNull("code"), INVALID_ROWS[-2:]),
        (Unique("code"), [("a", 3)]),
        (AcceptedValues("code", ("b",)), [("B", 1), ("a", 3)]),
        (
            NonNegative("amounts", ("fare", "tip")),
            [("a", -1, None), ("a", -1, -1), ("a", 0, -1)],
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_check_counts_and_lists_failures(spark, check, failing):
    df = spark.createDataFrame(INVALID_ROWS, "code string, fare int, tip int")
    assert rows(check.failing(df)) == failing
    assert rows(run_checks(df, [check]), "failures", "status", "row_count") == [
        (len(failing), "fail", 7)
    ]
    assert rows(run_checks(df.filter("code = 'b'"), [check]), "failures", "status") == [
        (0, "pass")
    ]
    assert rows(
        run_checks(df.limit(0), [check]), "failures", "status", "row_count"
    ) == [(0, "pass", 0)]


def test_models_declare_expected_check_counts():
    check_counts = Counter(check.name for model in MODELS for check in model.checks)
    assert check_counts == {
        "not_null": 28,
        "unique": 6,
        "accepted_values": 1,
        "non_negative": 1,
    }


def test_freshness_status_escalates_only_above_threshold(spark):
    expected_status_by_age = {
        -5: "pass",
        86_400: "pass",
        86_401: "warn",
        172_800: "warn",
        172_801: "error",
    }
    report = check_freshness(
        create_df(spark, "trip_records", [record()]),
        [NOON + timedelta(seconds=age) for age in expected_status_by_age],
    )
    assert dict(rows(report, "age_seconds", "status")) == expected_status_by_age


def test_freshness_reports_error_when_all_pickup_times_are_null(spark):
    report = check_freshness(
        create_df(spark, "trip_records", [record(pickup_datetime=None)]), [NOON]
    )
    assert rows(report) == [(NOON, None, None, "error")]
