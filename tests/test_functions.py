"""Edge-case tests for column expressions."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tripmart.functions import exact, times
from tripmart.functions.columns import decode, surrogate_key
from tripmart.functions.text import parse_strictly, split_csv
from tripmart.sources.schemas import DECIMAL, INT, TIMESTAMP_NTZ


@pytest.fixture
def check(spark):
    """Assert that an expression over columns `a` and `b` maps each key of `cases` to its value."""

    def assert_expression_results(expression, schema: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [case if isinstance(case, tuple) else (case,) for case in cases], schema
        )
        assert (
            dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))
            == cases
        )

    return assert_expression_results


def test_cents_to_dollars_rounds_half_away_from_zero(check):
    check(
        exact.cents_to_dollars("a"),
        "a bigint",
        {1999: 19.99, -5: -0.05, None: None, 2**63 - 1: (2**63 - 1) / 100},
    )
    check(exact.cents_to_dollars("a", 0), "a bigint", {1250: 13, -1250: -13, 1249: 12})
    check(exact.cents_to_dollars("a", 1), "a bigint", {115: 1.2, 125: 1.3})


def test_rounded_ratio_is_exact_and_requires_positive_divisor(check):
    cases = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (107, 40): 2.68,
        (1, 0): None,
        (1, -1): None,
        (None, 1): None,
    }
    check(exact.rounded_ratio(col("a"), col("b"), 2), "a bigint, b bigint", cases)


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_do_not_depend_on_partitioning(spark, partitions):
    amounts_df = spark.createDataFrame(
        [(0.1,), (1.01,), (None,)] * 500, "a double"
    ).repartition(partitions)
    assert amounts_df.agg(exact.exact_sum("a")).first()[0] == 555


def test_elapsed_minutes_truncate_toward_zero_and_ignore_dst(check):
    start = datetime(2023, 3, 12, 1, 59, 59)
    cases = {
        (start, datetime(2023, 3, 12, 2, 0, 58)): 0,
        (start, datetime(2023, 3, 12, 3, 1)): 61,
        (start, datetime(2023, 3, 12, 1, 58, 30)): -1,
        (start, None): None,
    }
    check(
        times.elapsed("a", "b", times.MINUTE), "a timestamp_ntz, b timestamp_ntz", cases
    )


def test_period_start_uses_wall_clock_time(check):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    cases = {
        dst_gap_time: datetime(2023, 3, 12, 2),
        pre_epoch_time: datetime(1969, 12, 31, 23),
    }
    check(times.period_start("a", times.HOUR), "a timestamp_ntz", cases)
    check(times.day_of("a"), "a timestamp_ntz", {pre_epoch_time: date(1969, 12, 31)})


def test_surrogate_key_uses_placeholder_for_nulls(check):
    hash_inputs = {
        ("x", "y"): "x-y",
        (None, "x"): "_null_-x",
        ("x", None): "x-_null_",
        ("", ""): "-",
    }
    digests = {
        parts: hashlib.md5(text.encode()).hexdigest()
        for parts, text in hash_inputs.items()
    }
    check(surrogate_key("a", "b"), "a string, b string", digests)


def test_decode_requires_exact_string_match(check):
    check(
        decode("a", {"1": "one"}),
        "a string",
        {"1": "one", "1 ": None, "1.0": None, None: None},
    )


def test_parse_strictly_accepts_only_plain_numbers_and_valid_timestamps(check):
    invalid_numbers = dict.fromkeys(
        ["", " 1", "1\n", "1e3", "n/a", "١", "1.", ".5", "1.234", "12345678901", None]
    )
    check(
        parse_strictly(col("a"), DECIMAL),
        "a string",
        invalid_numbers | {"-1.5": Decimal("-1.50"), "007": 7},
    )
    check(
        parse_strictly(col("a"), INT),
        "a string",
        invalid_numbers | {"1.0": None, "-3": -3},
    )
    invalid_timestamps = dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2023-02-01 24:00:00",
            "2023-02-01T10:00:00",
            "2023-2-1 1:0:0",
        ]
    )
    check(
        parse_strictly(col("a"), TIMESTAMP_NTZ),
        "a string",
        invalid_timestamps | {"2024-02-29 10:00:00": datetime(2024, 2, 29, 10)},
    )


def test_split_csv_handles_quotes_and_returns_null_for_malformed_lines(check):
    long_quoted_field = '"' + 'a""' * 20_000 + '"'
    cases = {
        "": [""],
        "a,, b,": ["a", "", " b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" wheel,x': ['5" wheel', "x"],
        'a,"cut, off': None,
        '"a"",b': None,
        '"a"b,c': None,
        long_quoted_field: ['a"' * 20_000],
    }
    check(split_csv(col("a")), "a string", cases)
