"""Tests comparing iterative operators with pure Python reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pandas as pd
import pytest

from fraudloom.operators import clipping, trusted_travel
from fraudloom.operators.components import connected_components
from fraudloom.operators.rings import card_testing_rings
from fraudloom.operators.trusted_travel import trusted_location_travel
from fraudloom.queries import derived
from tests.builders import DAY, HOUR, MINUTE, payment, transactions
from tests.compare import collect_by_key, records


def collect_user_histories(valid_df) -> dict[str, list]:
    histories = defaultdict(list)
    for row in valid_df.orderBy("transaction_timestamp", "transaction_id").collect():
        histories[row.user_id].append(row)
    return histories


def clip(cents: list[int]) -> tuple:
    inliers, iterations = cents, 0
    while True:
        count, total = len(inliers), sum(inliers)
        scaled_variance = count * sum(value**2 for value in inliers) - total**2
        remaining = [
            value
            for value in inliers
            if (count * value - total) ** 2 <= 9 * scaled_variance
        ]
        if len(remaining) == count:
            return (
                count,
                len(cents) - count,
                iterations,
                statistics.mean(inliers) / 100,
                statistics.pstdev(inliers) / 100,
            )
        inliers, iterations = remaining, iterations + 1


def great_circle_miles(start, end) -> float:
    """Compute the great-circle distance in miles from the chord length between two points."""

    def to_unit_vector(row):
        lat = math.radians(row.latitude)
        lon = math.radians(row.longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 3959
        * math.asin(min(1, math.dist(to_unit_vector(start), to_unit_vector(end)) / 2))
    )


def reference_trusted_travel(history: list) -> dict[str, tuple]:
    results, anchor = {}, None
    for row in history:
        has_coordinates = None not in (row.latitude, row.longitude)
        hours = (
            anchor and (row.transaction_timestamp - anchor.transaction_timestamp) / HOUR
        )
        speed = (
            great_circle_miles(anchor, row) / hours
            if has_coordinates and hours
            else None
        )
        flagged = speed is not None and speed > 500
        results[row.transaction_id] = (
            anchor and anchor.transaction_id,
            pytest.approx(speed),
            flagged,
        )
        if has_coordinates and not flagged:
            anchor = row
    return results


def assert_travel_matches_reference(valid_df):
    expected = {
        key: result
        for history in collect_user_histories(valid_df).values()
        for key, result in reference_trusted_travel(history).items()
    }
    actual = trusted_location_travel(valid_df).collect()
    assert len(actual) == len(expected)
    assert {row.transaction_id: tuple(row[2:]) for row in actual} == expected


@pytest.mark.parametrize(
    ("session", "most_in_one_row"), [("spark", 4096), ("skewed_spark", 5)]
)
def test_sigma_clipping_matches_reference(
    request, monkeypatch, session, most_in_one_row
):
    monkeypatch.setattr(clipping, "MAX_AMOUNTS_IN_ONE_ROW", most_in_one_row)
    rng = random.Random(1)
    amounts = {
        "heavy tail": [round(rng.gauss(50, 9), 2) for _ in range(400)]
        + [500.0, -500.0, 9000.0, 2e6],
        "ladder": [1.0] * 30 + [10.0**power for power in range(2, 9)],
        "at the limit": [1.0] * 9 + [11.0],
        "over the limit": [1.0] * 10 + [11.0],
        "constant": [0.1] * 12,
        "huge": [9_999_999_999_999.99] * 77,
        "refunds at the limit": [-1.0] * 9 + [-11.0],
        "single": [5.0, None],
        "unpriced": [None],
    }
    rows = [
        payment(f"{user}{n}", user_id=user, amount=amount)
        for user, values in amounts.items()
        for n, amount in enumerate(values)
    ]
    cents = {
        user: [round(amount * 100) for amount in values if amount is not None]
        for user, values in amounts.items()
    }
    expected = {
        user: pytest.approx(clip(values)) for user, values in cents.items() if values
    }
    baselines = clipping.clipped_spending_baselines(
        transactions(request.getfixturevalue(session), rows)
    ).collect()
    assert {row.user_id: tuple(row[1:]) for row in baselines} == expected
    assert clip(cents["ladder"])[2] == 7


def test_legitimate_payment_after_distant_fraud_is_not_flagged(spark):
    rows = [
        payment("home"),
        payment("fraud", MINUTE, longitude=90.0),
        payment("more fraud", 2 * MINUTE, longitude=90.0),
        payment("honest", 3 * MINUTE),
    ]
    result_df = trusted_location_travel(transactions(spark, rows))
    assert collect_by_key(result_df, "flag_untrusted_travel") == {
        "home": False,
        "fraud": True,
        "more fraud": True,
        "honest": False,
    }


def test_only_rows_between_flag_and_next_long_gap_reach_pandas_udf(spark, monkeypatch):
    """Stub the pandas UDF to drop its input, leaving only the rows that bypass it."""
    monkeypatch.setattr(
        trusted_travel,
        "_walker",
        lambda max_mph: lambda batches: (pd.DataFrame() for _ in batches),
    )
    normal_rows = [payment(f"calm{n}", n * MINUTE, user_id="calm") for n in range(3)]
    udf_rows = [
        payment("fraud", MINUTE, longitude=90.0),
        payment("honest", 2 * MINUTE),
        payment("rested", 2 * DAY),
    ]
    rows = [*normal_rows, payment("before"), *udf_rows, payment("after", 3 * DAY)]
    result_df = trusted_location_travel(transactions(spark, rows))
    assert collect_by_key(result_df, "anchor_transaction_id").keys() == {
        "calm0",
        "calm1",
        "calm2",
        "before",
        "after",
    }


def test_trusted_travel_matches_reference(any_spark, awkward_dir):
    assert_travel_matches_reference(derived.valid(any_spark, awkward_dir))


def test_trusted_travel_is_exact_when_speculative_anchors_never_converge(skewed_spark):
    """Payments switch between two distant locations, so the anchor stays at the one it starts from.

    Some segments have no coordinates.
    """
    rng = random.Random(2)
    longitudes = [None] * 12 + [rng.choice([0.0, 90.0]) for _ in range(300)]
    longitudes[150:165] = [None] * 15
    rows = [
        payment(f"{index}", index * MINUTE, longitude=longitude)
        for index, longitude in enumerate(longitudes)
    ]
    assert_travel_matches_reference(transactions(skewed_spark, rows))


def test_connected_components_of_long_random_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 230)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    expected = (
        dict.fromkeys(range(101, 164), 100)
        | dict.fromkeys([*range(201, 230), 299], 200)
        | {2: 1, 3: 1}
    )
    assert (
        collect_by_key(
            connected_components(spark.createDataFrame(edges, "a int, b int")),
            "component",
            "node",
        )
        == expected
    )


def test_rings_link_users_transitively_by_exact_merchant_name(any_spark):
    rows = [
        *[("b", "Shop", True)] * 2,
        ("c", "Shop", True),
        ("c", "Kiosk", True),
        ("a", "Kiosk", True),
        ("a", None, True),
        ("d", "shop", True),
        ("d", "", True),
        ("e", "", True),
        ("e", None, True),
        ("e", "Shop", False),
        ("f", "Shop", False),
    ]
    scores = any_spark.createDataFrame(
        rows, "user_id string, merchant_name string, flag_velocity_spike boolean"
    )
    expected = [
        ("a", "a", 3, 6),
        ("b", "a", 3, 6),
        ("c", "a", 3, 6),
        ("d", "d", 1, 2),
        ("e", "e", 1, 2),
    ]
    assert sorted(records(card_testing_rings(scores))) == expected
