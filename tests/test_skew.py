"""Skew handling redistributes hot keys across tasks without changing results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fraudloom.operators import joins, skew
from fraudloom.operators.history import WindowFrame, with_history
from tests.builders import MICROSECOND, MINUTE, SECOND, payment, transactions
from tests.compare import assert_same_rows, records
from tests.sessions import SKEW_SETTINGS, session_with

# Too large to store as integer cents. Using a power of two keeps its floating-point sums exact.
HUGE_VALUE = 2.0**60

FRAMES = [WindowFrame("near", 3 * SECOND), WindowFrame("far", MINUTE, nearest=SECOND)]

TIMELINES = {
    "spread out": lambda rng: rng.randrange(600) * SECOND
    + rng.randrange(2) * MICROSECOND,
    "few instants": lambda rng: rng.choice([0, 1, 3, 4, 60, 61]) * SECOND,
    "one instant": lambda rng: 0 * SECOND,
}


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where every third row has the key 'hot' and all other keys have only a few rows."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.floor(F.col("id") / 9).cast("string")
    )
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("timeline", TIMELINES)
def test_hot_key_history_matches_brute_force(skewed_spark, timeline):
    rng = random.Random(timeline)
    payments = [
        payment(
            f"{rng.getrandbits(32):x}",
            TIMELINES[timeline](rng),
            user_id=rng.choice(["hot", "hot", "warm", f"cold{rng.randrange(30)}"]),
            amount=rng.choice([None, -1.5, 0.01, 7.0, 123456.78, HUGE_VALUE]),
        )
        for _ in range(400)
    ]
    sorted_payments = sorted(
        payments, key=lambda row: (row["txn_timestamp"], row["transaction_id"])
    )
    result_rows = with_history(
        transactions(skewed_spark, payments), FRAMES, previous=True
    ).collect()
    assert len(result_rows) == len(payments)
    for row in result_rows:
        user_txns = [txn for txn in sorted_payments if txn["user_id"] == row.user_id]
        ids = [None, *(txn["transaction_id"] for txn in user_txns)]
        assert row.prev_transaction_id == ids[ids.index(row.transaction_id) - 1]
        for frame in FRAMES:
            earliest, latest = (
                row.transaction_timestamp - frame.farthest,
                row.transaction_timestamp - frame.nearest,
            )
            frame_txns = [
                txn for txn in user_txns if earliest <= txn["txn_timestamp"] <= latest
            ]
            cents = [
                round(txn["amount"] * 100)
                for txn in frame_txns
                if txn["amount"] is not None
            ]
            groups = (
                [value for value in cents if (value > HUGE_VALUE) == is_huge]
                for is_huge in (False, True)
            )
            expected = [
                len(frame_txns),
                *(
                    sum(value**power for value in group)
                    for group in groups
                    for power in range(3)
                ),
            ]
            row_count, amount_count, sum_high, sum_low, *other_totals = (
                row[name] for name in frame.totals
            )
            assert [
                row_count,
                amount_count,
                (sum_high << 25) + sum_low,
                *other_totals,
            ] == expected


def test_only_hot_keys_are_split_into_balanced_segments(spark):
    df = make_skewed_df(spark, 600_000)
    sort_key = F.struct("key", "id")
    segments = skew.plan_segments(df, "key", [sort_key], ["id"])
    assert segments.hot_keys == ("hot",)
    segment_sizes = dict(df.groupBy(segments.locate([sort_key])[0]).count().collect())
    assert segment_sizes.pop(None) == 400_000
    assert len(segment_sizes) >= 8
    assert max(segment_sizes.values()) < 2 * 200_000 / len(segment_sizes)


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(600_000).withColumn("key", F.floor(F.col("id") / 100))
    assert skew.plan_segments(df, "key", [F.struct("key", "id")], ["id"]) is None
    assert skew.find_hot_keys(df, "key", ["id"]) == {}


def test_segment_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SEGMENTS", 9)
    segments = skew.plan_segments(
        make_skewed_df(spark, 600_000), "key", [F.struct("key", "id")], ["id"]
    )
    assert 0 < segments.cut_count <= 9


def test_running_totals_continue_across_segments(any_spark):
    totals_df = skew.running_totals(
        make_skewed_df(any_spark, 900),
        "key",
        ["id"],
        {"total": F.col("id"), "rank": F.lit(1)},
    )
    hot_key_df = totals_df.filter("key = 'hot'").orderBy("id")
    assert records(hot_key_df, "rank", "total") == list(
        enumerate(accumulate(range(0, 900, 3)), start=1)
    )
    assert records(totals_df.filter("key = '1'").orderBy("id"), "total") == [
        (10,),
        (21,),
        (34,),
        (48,),
        (64,),
        (81,),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(any_spark, how):
    fact_df = make_skewed_df(any_spark, 900)
    lookup_df = any_spark.createDataFrame(
        [("hot", 1), ("2", 2), ("absent", 3)], "key string, value int"
    )
    assert_same_rows(
        joins.join_lookup(fact_df, lookup_df, "key", ["id"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_large_lookup_join_distributes_hot_key_across_tasks(spark):
    session = session_with(
        spark, SKEW_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    )
    lookup_df = session.createDataFrame([("hot",)], "key string")
    joined_df = joins.join_lookup(
        make_skewed_df(session, 9000), lookup_df, "key", ["id"], "inner"
    )
    rows_per_partition = Counter(records(joined_df.select(F.spark_partition_id())))
    assert rows_per_partition.total() == 3000
    assert max(rows_per_partition.values()) < 1000


def test_semi_join_is_exact_when_keys_exceed_broadcast_threshold(skewed_spark):
    df = skewed_spark.range(5000).select(F.nullif("id", F.lit(7)).alias("key"))
    join_keys = [None, *range(0, 6000, 50)]
    keys_df = skewed_spark.createDataFrame([(key,) for key in join_keys * 2], "key int")
    assert Counter(records(joins.semi_join(df, keys_df))) == Counter(
        (key,) for key in join_keys[:101]
    )
