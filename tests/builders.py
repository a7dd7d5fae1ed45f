"""Test data builders. All people, merchants, payments and notes here are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fraudloom import schemas
from fraudloom.operators.validation import deliveries
from fraudloom.vocabulary import ARCHETYPES, DISPOSITIONS

# This local time does not exist in the test session's time zone: it falls in the spring DST gap.
START = datetime(2025, 3, 9, 2, 30)
MICROSECOND, SECOND, MINUTE, HOUR, DAY = (
    timedelta(seconds=seconds) for seconds in (1e-6, 1, 60, 3600, 86400)
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

CITIES = [
    ("Eastport", "XA", 10.0, 179.9),
    ("Westport", "XA", 10.0, -179.9),
    ("Eastport", "XB", -10.0, -0.1),
    ("Zürich ", "XB", 47.4, 8.5),
    (None, None, 120.0, 30.0),
]

_REDELIVERY_CHANGES = [
    {"user_id": None},
    {"txn_timestamp": None},
    {"user_id": "bob"},
    {"txn_timestamp": START},
    {"amount": 1.0},
]


def payment(
    transaction_id: str, after: timedelta = timedelta(0), **values: object
) -> dict:
    """Build a raw transaction with event and ingestion time ``START + after``. ``values`` overrides any column."""
    return {
        "transaction_id": transaction_id,
        "user_id": "user",
        "txn_timestamp": START + after,
        "amount": 10.0,
        "merchant_name": "Corner Shop",
        "merchant_category": "Food",
        "city": "Home",
        "country": "XA",
        "latitude": 0.0,
        "longitude": 0.0,
        "is_fraud": False,
        "fraud_type": None,
        "ingested_at": START + after,
    } | values


def make_payment_burst(
    prefix: str, count: int, after: timedelta = timedelta(0), **values: object
) -> list[dict]:
    """Build payments one second apart, with IDs made of ``prefix`` and a sequence number starting at 00."""
    return [
        payment(f"{prefix}{index:02d}", after + index * SECOND, **values)
        for index in range(count)
    ]


def decision(
    decision_id: int,
    transaction_id: str,
    disposition: str | None,
    after: timedelta = DAY,
) -> dict:
    return {
        "decision_id": decision_id,
        "transaction_id": transaction_id,
        "disposition": disposition,
        "decided_at": START + after,
    }


def report(
    report_id: int,
    transaction_id: str,
    is_fraud: bool | None,
    after: timedelta = DAY,
    fraud_type: str | None = None,
) -> dict:
    return {
        "report_id": report_id,
        "transaction_id": transaction_id,
        "reported_at": START + after,
        "is_fraud": is_fraud,
        "fraud_type": fraud_type,
    }


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in schemas.INPUT_TABLES[table].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input table's schema."""
    ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in schemas.INPUT_TABLES[table].items()
    )
    return spark.createDataFrame(arrow_table(table, rows), ddl)


def transactions(spark: SparkSession, payments: Iterable[Mapping]) -> DataFrame:
    """Convert payments to the detectors' input format. All payments must be valid."""
    return deliveries(make_input_df(spark, "raw_transactions", payments))


def append_input_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet part file to an input table in ``data_dir`` and return the table path."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate all input tables with a high density of edge cases.

    Covers a skewed user with a third of the rows, ties, window frame boundaries, nulls, unusual strings, refunds,
    late-arriving rows, exact duplicates, and redeliveries with a different user or timestamp.
    """
    rng = random.Random(seed)
    users = ["pooled"] * 4 + ["", "ann", "Ann", "änn", "bob", "cy", "no-profile", "𝔷ed"]
    payments = _make_edge_case_payments(rng, users, 150)
    ids = [row["transaction_id"] for row in payments] + [
        "unknown",
        ' "odd",\r\nid ',
        "",
    ]
    dispositions = [*DISPOSITIONS, "new", "", None]
    fraud_types = [
        None,
        "other",
        "VELOCITY_SPIKE",
        *(archetype.label for archetype in ARCHETYPES),
    ]
    decisions = [
        decision(
            decision_id,
            rng.choice(ids),
            rng.choice(dispositions),
            rng.randrange(9) * 40 * DAY,
        )
        for decision_id in range(900)
    ] + [
        decision(1000 + index, unmatched_id, "NEW")
        for index, unmatched_id in enumerate(ids[-3:])
    ]
    reports = [
        report(
            report_id,
            transaction_id=rng.choice(ids),
            is_fraud=rng.choice([True, False, None]),
            after=rng.randrange(9) * 30 * DAY,
            fraud_type=rng.choice(fraud_types),
        )
        for report_id in range(600)
    ]
    profiles = [
        dict(
            zip(
                schemas.USER_PROFILES,
                (user, *rng.choice(CITIES), 20.0, rng.choice([5.0, 300.0, 0.0, None])),
            )
        )
        for user in sorted({*users, "idle"} - {"no-profile"})
    ]
    configs = [
        ("default", 40, 35, 25, 60, 35, 25),
        ("heavy", 70, 55, 45, 150, 110, 50),
        ("mute", 0, 0, 0, 3, 2, 0),
    ]
    tables = {
        "raw_transactions": payments,
        "user_profiles": profiles,
        "triage_decisions": decisions,
        "fraud_reports": reports,
        "feed_messages": _make_edge_case_messages(
            rng, _make_edge_case_payments(rng, users, 40, prefix="f") + payments[:5]
        ),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return tables | {
        "scoring_configs": [
            dict(zip(schemas.SCORING_CONFIGS, config)) for config in configs
        ],
        "places": [
            dict(zip(schemas.PLACES, (7 * index, *city)))
            for index, city in enumerate(CITIES[:4])
        ],
        "place_pairs": [
            dict(zip(schemas.PLACE_PAIRS, pair)) for pair in [(3, 0, 14), (-9, 21, 7)]
        ],
    }


def _make_edge_case_payments(
    rng: random.Random, users: list[str], num_sequences: int, prefix: str = "t"
) -> list[dict]:
    interval_sets = [
        [0 * SECOND, MICROSECOND, SECOND, 5 * SECOND],
        [0 * SECOND],
        [MINUTE, MINUTE + MICROSECOND, 30 * MINUTE, 30 * MINUTE + MICROSECOND, HOUR],
        [SECOND, HOUR, DAY, DAY, 30 * DAY, 30 * DAY + MICROSECOND],
    ]
    payments = []
    for _ in range(num_sequences):
        user = rng.choice(users)
        intervals = rng.choice(interval_sets)
        offset = (
            rng.choice([0, 20, 60, 90, 113, 150, 176, 205, 240]) * DAY
            + rng.choice([0, 1289, 1290]) * MINUTE
        )
        merchant = rng.choice(
            [
                "Shop",
                " shop ",
                "SHOP  X",
                "Café",
                "",
                None,
                f"only {user}",
                f"only {user}",
            ]
        )
        for _ in range(rng.randrange(1, 15)):
            offset += rng.choice(intervals)
            city, country, latitude, longitude = rng.choices(CITIES, [8, 2, 1, 1, 1])[0]
            row = payment(
                f"{prefix}{rng.getrandbits(40):010x}",
                offset,
                user_id=user,
                amount=rng.choices(
                    [10.0, 10.05, 12.5, 0.0, -8.25, 900.0, 7e6, None],
                    [9, 9, 9, 1, 1, 2, 0.1, 2],
                )[0],
                merchant_name=merchant,
                merchant_category=rng.choice(["Food", "food", None]),
                city=city,
                country=country,
                latitude=rng.choices([latitude, None], [15, 1])[0],
                longitude=longitude,
                is_fraud=rng.choice([True, False, False, None]),
                fraud_type=rng.choice(
                    [
                        None,
                        None,
                        "other",
                        "VELOCITY_SPIKE",
                        *(kind.label for kind in ARCHETYPES),
                    ]
                ),
                ingested_at=START
                + offset
                + rng.choice(
                    [-MINUTE, *[SECOND] * 8, DAY, DAY + MICROSECOND, 40 * DAY]
                ),
            )
            payments.append(row)
            if rng.random() < 0.15:
                overrides = rng.choice(_REDELIVERY_CHANGES)
                ingested_at = row["ingested_at"] + rng.choice([-HOUR, HOUR, 9 * DAY])
                payments.append(row | overrides | {"ingested_at": ingested_at})
    return payments


def _make_edge_case_messages(rng: random.Random, payments: list[dict]) -> list[dict]:
    messages = []
    for message_id, row in enumerate(rng.sample(payments, len(payments))):
        fields = {name: row[name] for name in schemas.PAYMENT_COLUMNS if name in row}
        event_time = row["txn_timestamp"] and row["txn_timestamp"].isoformat(
            rng.choice("T ")
        )
        json_text = json.dumps(fields | {"timestamp": event_time})
        # Some payloads are intentionally malformed.
        payload = rng.choices(
            [json_text, json_text[:-9], "", None, "[]"], [30, 1, 1, 1, 1]
        )[0]
        messages.append(
            {
                "message_id": message_id,
                "received_at": row["ingested_at"],
                "payload": payload,
            }
        )
    return messages
