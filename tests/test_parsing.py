"""Tests for parsing trip files and messages. All lines and payloads, including the corrupt ones, are synthetic."""

from decimal import Decimal

from tests.comparing import rows
from tests.made_up import create_df
from tripmart.plans.loading import load_trip_files
from tripmart.session import session_settings
from tripmart.sources.messages import parse_messages
from tripmart.sources.raw import RAW_FILE_TRIPS, REJECTED_LINES
from tripmart.sources.trip_files import read_numbered_lines


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {number}" if number % 7 else "" for number in range(1, 3000)],
        "b c.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual = rows(read_numbered_lines(spark, str(tmp_path)))
    assert actual == [
        (name, number, line)
        for name in files
        for number, line in enumerate(files[name], start=1)
    ]


def test_load_quarantines_malformed_lines_and_is_idempotent(spark, warehouse):
    raw_lines = [
        "Fare_Amount,note,vendor_id",
        '5.5,"a, b", 1',
        "5,x",
        '5,"x,1',
        "n/a,x,1",
        "",
        ",,",
        ",,",
    ]
    lines = [
        {"file_name": "t_2023-04.csv", "line_no": n, "line": text}
        for n, text in enumerate(raw_lines, start=1)
    ]
    lines.append({"file_name": "headless.csv", "line_no": 2, "line": "1"})
    for batch in (lines[:3], lines, lines):
        load_trip_files(create_df(spark, "trip_file_lines", batch), warehouse)
    assert rows(
        warehouse.read(RAW_FILE_TRIPS),
        "line_no",
        "fare_amount",
        "vendor_id",
        "data_file_month",
    ) == [
        (2, Decimal("5.50"), " 1", 4),
        (7, None, None, 4),
        (8, None, None, 4),
    ]
    assert rows(warehouse.read(REJECTED_LINES), "line_no", "line", "reason") == [
        (2, "1", "no_header"),
        (3, "5,x", "field_count"),
        (4, '5,"x,1', "bad_quotes"),
        (5, "n/a,x,1", "bad_value"),
        (6, "", "field_count"),
    ]


def test_message_must_be_single_json_object_with_valid_trip_field_types(spark):
    expected_reasons = {
        ' {"vendor_id": "", "other": [1]} ': None,
        '{"vendor_id": "null"}': None,
        '{"fare_amount": 100, "extra": -0.10, "tip_amount": null}': None,
        '{"passenger_count": 1.0, "extra": 1.500}': None,
        '{"vendor_id":"1","meta":{"a":1,"a":2}}': None,
        '{"vendor_id":"1","note":"x","note":"y","end_mark":[],"damage":1}': None,
        '{"vendor_id": 1}': "bad_value",
        '{"vendor_id": ["1"]}': "bad_value",
        '{"fare_amount": "1.50"}': "bad_value",
        '{"fare_amount": 1.505}': "bad_value",
        '{"passenger_count": true}': "bad_value",
        '{"passenger_count": 3000000000}': "bad_value",
        '{"pickup_datetime": "2024-02-30 10:00:00"}': "bad_value",
        '{"Vendor_Id": "1", "trip": {"vendor_id": "1"}, "extra": null}': "no_trip_field",
        '{"vendor_id": "1"} {"vendor_id": "2"}': "not_an_object",
        '{"vendor_id": "1"}, {"vendor_id": "2"}': "not_an_object",
        '{"vendor_id": "1"}]': "not_an_object",
        '{"vendor_id": "1", "vendor_id": "2"}': "not_an_object",
        "{'vendor_id': '1'}": "not_an_object",
        '{"fare_amount": NaN}': "not_an_object",
        '[{"vendor_id": "1"}]': "not_an_object",
        '{"vendor_id": "1", "note": [1,]}': "not_an_object",
        '{"vendor_id": "1", "note": "cut off': "not_an_object",
        '{"vendor_id": "1"}]}': "not_an_object",
        "null": "not_an_object",
        "": "not_an_object",
        None: "not_an_object",
    }
    messages_df = create_df(
        spark, "trip_messages", [{"payload": payload} for payload in expected_reasons]
    )
    assert (
        dict(rows(parse_messages(messages_df), "payload", "reason")) == expected_reasons
    )


def test_json_numbers_are_parsed_by_value_regardless_of_notation(spark):
    literals_by_value = {
        (10**7, 10**7): ["10000000", "1e7", "1.0E+7", "10000000.000"],
        (1, 1): ["1", "1.0", "1e0", "10e-1"],
        (None, Decimal("0.07")): ["0.07", "7e-2", "0.0700"],
        (None, Decimal("-9999999999.99")): ["-9999999999.99", "-9.99999999999e9"],
        (None, None): [
            "0.001",
            "1e-3",
            "1e-40",
            "1e10",
            "1e999",
            "1.00000000000000000001",
            "true",
            '"1"',
            "[1]",
        ],
    }
    expected = {
        f'{{"passenger_count": {literal}, "fare_amount": {literal}}}': value
        for value, literals in literals_by_value.items()
        for literal in literals
    }
    parsed_df = parse_messages(
        create_df(
            spark, "trip_messages", [{"payload": payload} for payload in expected]
        )
    )
    assert {
        row.payload: (row.passenger_count, row.fare_amount)
        for row in parsed_df.collect()
    } == expected
