"""Synthetic upstream test data, including deliberately malformed CSV lines and messages."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.sources import schemas
from tripmart.sources.schemas import TRIP_FIELDS, TRIP_KEY, Columns, to_struct_type

NOON = datetime(2023, 3, 15, 12)

TABLE_COLUMNS = {
    "trip_records": schemas.RAW_TRIP_COLUMNS | {"airport_fee": schemas.DECIMAL},
    "zone_lookup": schemas.ZONE_COLUMNS | {"zone_geom": schemas.TEXT},
    "zone_revisions": schemas.REVISION_COLUMNS,
    "trip_corrections": schemas.CORRECTION_COLUMNS,
    "trip_feed": schemas.FEED_COLUMNS,
    "trip_messages": schemas.MESSAGE_COLUMNS,
    "trip_file_lines": schemas.FILE_LINE_COLUMNS,
}


def record(pickup: datetime = NOON, minutes: float = 10, **changes) -> dict:
    """Return a valid card-paid trip from zone '1' to zone '2', with `changes` applied as field overrides."""
    return {
        "vendor_id": "1",
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2,
        "rate_code": "1",
        "store_and_fwd_flag": "N",
        "payment_type": "1",
        "fare_amount": 10,
        "extra": 0,
        "mta_tax": 0,
        "tip_amount": 2,
        "tolls_amount": 0,
        "imp_surcharge": 0,
        "total_amount": 12,
        "pickup_location_id": "1",
        "dropoff_location_id": "2",
        "data_file_year": 2023,
        "data_file_month": 3,
    } | changes


def make_zone(
    zone_id: str | None, name: str | None, borough: str | None, **extra_fields
) -> dict:
    return {"zone_id": zone_id, "zone_name": name, "borough": borough} | extra_fields


def make_correction(
    trip: dict, correction_id: int, kind: str | None = "amend", hour: int = 0, **cents
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "issued_at": datetime(2024, 1, 1, hour),
        "correction_type": kind,
    }
    return {name: trip[name] for name in TRIP_KEY} | metadata | cents


CLEAN_ZONES = [
    make_zone("1", "Harbour", "Manhattan"),
    make_zone("2", "JFK Airport", "Queens"),
]


def to_arrow(rows: Iterable[Mapping], columns: Columns) -> pa.Table:
    def coerce_value(row: Mapping, name: str):
        value = row.get(name)
        return (
            Decimal(f"{value:.2f}")
            if value is not None and columns[name] == schemas.DECIMAL
            else value
        )

    coerced_rows = [{name: coerce_value(row, name) for name in columns} for row in rows]
    return pa.Table.from_pylist(
        coerced_rows, schema=to_arrow_schema(to_struct_type(columns))
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named upstream table."""
    return spark.createDataFrame(
        to_arrow(rows, TABLE_COLUMNS[table_name]),
        to_struct_type(TABLE_COLUMNS[table_name]),
    )


def make_sources(
    spark: SparkSession,
    records: Iterable[Mapping],
    zones: Iterable[Mapping] = CLEAN_ZONES,
) -> dict:
    """Create the source DataFrames for a build from trip records and zones."""
    return {
        "raw_trips": create_df(spark, "trip_records", records),
        "raw_zones": create_df(spark, "zone_lookup", zones),
    }


def write_upstream(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all upstream tables to `output_dir` as Parquet; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with frequent ties, nulls, boundary values and hot keys."""
    rng = random.Random(seed)
    records = _make_edge_case_records(rng)
    feed = _make_edge_case_feed(rng, records)
    return {
        "trip_records": records,
        "zone_lookup": _EDGE_CASE_ZONES,
        "zone_revisions": _make_edge_case_revisions(rng),
        "trip_corrections": _make_edge_case_corrections(rng, records),
        "trip_feed": feed,
        "trip_messages": _make_edge_case_messages(rng, feed),
        "trip_file_lines": _make_edge_case_csv_lines(rng, records),
    }


_EDGE_CASE_ZONES = [
    make_zone("1", "Harbour", "Manhattan"),
    make_zone("1", "harbour", "Bronx"),
    make_zone("2", "JFK Airport", "Queens"),
    make_zone("2", "JFK Airport", "Queens"),
    make_zone("3", "Newark Airport", "queens"),
    make_zone("3", "Newark Airport", "EWR"),
    make_zone("12", "JFK Airport ", None),
    make_zone("", None, "Queens"),
    make_zone("", "Blank", "Bronx"),
    make_zone(None, "Nowhere", "Überall"),
]

# Trips cluster around these timestamps: day, month and year boundaries, the daylight saving
# gap in New York, and the Unix epoch.
_HOT_TIMESTAMPS = (
    datetime(1970, 1, 1),
    datetime(2022, 3, 13),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 4, 1),
    datetime(2023, 7, 3, 7),
    datetime(2023, 10, 1),
)


def _make_edge_case_record(rng: random.Random, base_time: datetime) -> dict:
    offset = timedelta(
        seconds=150 * rng.randint(-60, 60),
        microseconds=rng.choice([0, 0, 0, 0, 1, 500_000]),
    )
    trip = record(
        base_time + offset,
        minutes=rng.choice(
            [-5, 59 / 60, 1, 2.5, 3, 5, 5, 7.5, 10, 30, 59.99, 60, 299.99, 300]
        ),
        vendor_id=rng.choice(["1", "1", "2", "6", None]),
        passenger_count=rng.choice([0, 1, 1, 1, 1, 2, 2, 3, 4, 6]),
        trip_distance=rng.choice([0, 0.01, 1, 1.25, 1.25, 2, 3.33, 100, 9000]),
        rate_code=rng.choice(["1", "1", "1", "2", "6", "1.0"]),
        payment_type=rng.choice(["1", "1", "1", "2", "3", "4", "5", "6", "1 "]),
        fare_amount=rng.choice([-8, 0.01, 8, 8, 8, 8, 8, 8, 8.1, 8.1, 8.4, 8.41, 200]),
        tip_amount=rng.choice([-0.01, 0, 0.01, 0.4, 2.01, 4]),
        total_amount=rng.choice([-10.01, 8, 10.01, 10.01, 10.02, 12, 12, 250]),
        airport_fee=rng.choice([None, 1.99]),
        pickup_location_id=rng.choice(["1", "2", "2", "2", "3", "12", "", "99"]),
        dropoff_location_id=rng.choice(["1", "1", "1", "2", "2", "3", "23", "é"]),
        data_file_year=rng.choice([2022, 2023]),
        data_file_month=rng.choice([3, 4, 12]),
    )
    return trip | ({rng.choice(list(TRIP_FIELDS)): None} if rng.random() < 0.2 else {})


def _make_redelivered_record(rng: random.Random, trip: dict) -> dict:
    random_trip = _make_edge_case_record(rng, NOON)
    non_key_columns = [name for name in random_trip if name not in TRIP_KEY]
    return trip | {
        name: random_trip[name]
        for name in rng.sample(non_key_columns, rng.choice([0, 1, 3, 10]))
    }


def _make_edge_case_records(rng: random.Random) -> list[dict]:
    records = [
        _make_edge_case_record(rng, base_time)
        for base_time in _HOT_TIMESTAMPS
        for _ in range(250)
    ]
    records += [
        _make_redelivered_record(rng, rng.choice(records[::3])) for _ in range(700)
    ]
    # Add near-duplicates with clock drift: a dense cluster spanning midnight, then a transitive chain.
    start = datetime(2023, 3, 31, 23, 58)
    drifts = [(rng.randint(0, 400) / 2, rng.randint(0, 400) / 2) for _ in range(250)]
    for pickup_drift, dropoff_drift in drifts + [
        (300 + 10 * step, 300 + 10 * step) for step in range(300)
    ]:
        overrides = {
            "dropoff_datetime": start + timedelta(minutes=20, seconds=dropoff_drift)
        }
        records.append(
            record(start + timedelta(seconds=pickup_drift), vendor_id=None, **overrides)
        )
    # Add enough Mondays for a volume baseline, then repeat one record so it makes up a third of the table.
    for week, trip_count in enumerate([4, 4, 5, 4, 0, 1, 2, 6, 7]):
        records += [
            record(datetime(2023, 8, 7, hour) + timedelta(weeks=week))
            for hour in range(trip_count)
        ]
    records += [record()] * (len(records) // 2)
    rng.shuffle(records)
    return records


def _make_edge_case_revisions(rng: random.Random) -> list[dict]:
    return [
        make_zone(
            rng.choice(["1", "2", "2", "12", "99", "100", None]),
            rng.choice(["Harbour", "JFK Airport", "JFK Airport", None]),
            rng.choice(["Queens", "Queens", "queens", None]),
            revision_id=revision_id,
            revised_at=rng.choice(_HOT_TIMESTAMPS[1:]),
        )
        for revision_id in rng.sample(range(100), 30)
    ]


def _make_edge_case_corrections(rng: random.Random, records: list[dict]) -> list[dict]:
    return [
        make_correction(
            rng.choice(records[:200]),
            correction_id,
            rng.choice(["amend", "amend", "amend", "void", "VOID", None]),
            hour=rng.randint(0, 2),
            **{
                f"{name}_cents": rng.choice([None, -1250, 0, 1, 800, 1250])
                for name in ("fare", "tip", "total")
            },
        )
        for correction_id in rng.sample(range(1000), 400)
    ]


def _make_edge_case_feed(rng: random.Random, records: list[dict]) -> list[dict]:
    trips = [
        _make_edge_case_record(rng, datetime(2024, 1, day))
        for day in (1, 2, 8)
        for _ in range(150)
    ] + records[:100]
    trips += [_make_redelivered_record(rng, rng.choice(trips[::4])) for _ in range(400)]
    delays = [timedelta(hours=hours) for hours in (-1, 0, 1, 1, 1, 6, 24, 48, 49)]
    feed = [
        trip
        | {
            "feed_id": feed_id,
            "received_at": (trip[rng.choice(TRIP_KEY[1:3])] or NOON)
            + rng.choice(delays)
            + timedelta(microseconds=rng.choice([0, 0, 1])),
        }
        for feed_id, trip in enumerate(trips)
    ]
    feed += rng.choices(feed, k=100) + [feed[0]] * 400
    rng.shuffle(feed)
    return feed


_BAD_VALUES = (
    {"fare_amount": "n/a"},
    {"fare_amount": 1.234},
    {"total_amount": 12345678901},
    {"passenger_count": 1.5},
    {"pickup_datetime": "2023-02-30 10:00:00"},
    {"dropoff_datetime": "2023-02-03"},
)


def _make_payload_fields(rng: random.Random, trip: dict) -> dict:
    fields = {name: trip[name] for name in TRIP_FIELDS}
    fields |= {
        name: f"{value:%Y-%m-%d %H:%M:%S}"
        for name, value in fields.items()
        if isinstance(value, datetime)
    }
    return fields | (rng.choice(_BAD_VALUES) if rng.random() < 0.2 else {})


def _make_edge_case_messages(rng: random.Random, feed: list[dict]) -> list[dict]:
    payloads = [
        None,
        "",
        "link down",
        "[]",
        "{}",
        '{"heartbeat": true}',
        '{"vendor_id": null}',
        '{"vendor_id": 1}',
    ]
    for trip in feed[:150]:
        fields = rng.sample(sorted(_make_payload_fields(rng, trip).items()), 15)
        payload = json.dumps(
            dict(fields) | {"meter": {"fare_amount": "nested"}, "Extra": "other"}
        )
        payloads.append(
            rng.choice([payload] * 6 + [payload[:-9], payload + " x", f"[{payload}]"])
        )
    messages = [
        {
            "message_id": message_id,
            "received_at": feed[message_id]["received_at"],
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    ]
    return messages + rng.choices(messages, k=40)


def _make_edge_case_csv_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    headers = {
        "trips_2023-04_1.csv": list(TRIP_FIELDS),
        "2022-12 and 2023-01.csv": [
            "Note",
            *(name.upper() for name in reversed(TRIP_FIELDS)),
            "note",
            "Zed",
        ],
        "undated.csv": ["fare_amount", "vendor_id", "Fare_Amount"],
        "headless_2023-01.csv": list(TRIP_FIELDS),
    }
    line_records = [
        {"file_name": "only_header.csv", "line_no": 1, "line": '"vendor_id",x'}
    ]
    for file_name, header in headers.items():
        csv_lines = [",".join(header)]
        for trip in rng.sample(records, 60):
            fields = _make_payload_fields(rng, trip) | {
                "note": 'bags, "large"',
                "store_and_fwd_flag": 'N,"Y"',
            }
            values = [
                "" if fields.get(name.lower()) is None else str(fields[name.lower()])
                for name in header
            ]
            line = ",".join(
                _quote_csv_field(value) if "," in value or rng.random() < 0.1 else value
                for value in values
            )
            csv_lines.append(
                rng.choice(
                    [line] * 8
                    + ["", line + ",", line[: rng.randint(1, 90)], csv_lines[0]]
                )
            )
        first_line_no = 2 if file_name.startswith("headless") else 1
        line_records += [
            {"file_name": file_name, "line_no": line_no, "line": text}
            for line_no, text in enumerate(csv_lines, first_line_no)
        ]
    return line_records


def _quote_csv_field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'
