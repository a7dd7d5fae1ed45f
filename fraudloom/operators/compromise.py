"""Common point of purchase analysis: trace reported fraud to merchants where cards may have been compromised."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import floor_timestamp, period_start
from fraudloom.functions.names import normalized_merchant_key
from fraudloom.operators.joins import broadcast_if_small, join_lookup
from fraudloom.operators.labels import get_latest_reports
from fraudloom.operators.relational import union_by_name
from fraudloom.scratch import keep

# Maximum time after a visit within which fraud is attributed to the merchant.
EXPOSURE_WINDOW = timedelta(hours=720)


def common_points_of_purchase(
    transactions: DataFrame, reports: DataFrame, exposure: timedelta = EXPOSURE_WINDOW
) -> DataFrame:
    """Count ``customers`` per merchant and month, and the ``victims`` defrauded within ``exposure`` after a visit.

    A transaction is fraud if its latest decided report was upheld. Any other transaction with a merchant is a visit.
    ``expected_victims`` applies the month's victim rate across all merchants, and ``lift`` is actual over expected.
    """
    fraud_ids = keep(
        get_latest_reports(reports)
        .filter("is_fraud")
        .select("transaction_id", F.lit(True).alias("upheld"))
    )
    timestamp = F.col("transaction_timestamp")
    labeled = transactions.join(broadcast_if_small(fraud_ids), "transaction_id", "left")
    events = keep(
        labeled.select(
            "user_id", timestamp, normalized_merchant_key().alias("merchant"), "upheld"
        )
    )
    visits = _flag_subsequent_fraud(
        events.filter(F.col("upheld").isNull()).dropna(subset="merchant"),
        events,
        exposure,
    )
    merchant_counts = keep(
        visits.groupBy(
            "merchant", period_start(timestamp, "month").alias("month"), "user_id"
        )
        .agg(F.bool_or("fraud_follows").alias("is_victim"))
        .groupBy("merchant", "month")
        .agg(F.count("*").alias("customers"), F.count_if("is_victim").alias("victims"))
    )
    monthly_totals = (
        merchant_counts.groupBy("month")
        .sum("customers", "victims")
        .toDF("month", "all_customers", "all_victims")
    )
    expected = (
        F.col("customers").cast("double")
        * F.col("all_victims")
        / F.col("all_customers")
    )
    return join_lookup(
        merchant_counts, monthly_totals, "month", ["merchant"], "inner"
    ).select(
        *merchant_counts.columns,
        expected.alias("expected_victims"),
        F.try_divide("victims", expected).alias("lift")
    )


def _flag_subsequent_fraud(
    visits: DataFrame, events: DataFrame, exposure: timedelta
) -> DataFrame:
    """Add ``fraud_follows`` without a many-to-many join between a user's visits and fraud events.

    With time buckets of length ``exposure``, only two fraud events can affect a visit: the last one in the same
    bucket and the first one in the next.
    """
    timestamp = F.col("transaction_timestamp")
    bucket = floor_timestamp(timestamp, exposure)
    fraud_events = events.filter("upheld")
    same_bucket = fraud_events.select(
        "user_id", bucket.alias("slot"), timestamp.alias("last_here")
    )
    previous_bucket = fraud_events.select(
        "user_id", (bucket - exposure).alias("slot"), timestamp.alias("first_after")
    )
    grouped = union_by_name([same_bucket, previous_bucket]).groupBy(
        F.struct("user_id", "slot").alias("place")
    )
    fraud_lookup = keep(
        grouped.agg(
            F.max("last_here").alias("last_here"),
            F.min("first_after").alias("first_after"),
        )
    )
    keyed_visits = visits.withColumn("place", F.struct("user_id", bucket.alias("slot")))
    joined = join_lookup(
        keyed_visits,
        fraud_lookup,
        "place",
        ["user_id", "transaction_timestamp", "merchant"],
        "left",
    )
    return joined.withColumn(
        "fraud_follows",
        (F.col("last_here") > timestamp)
        | (F.col("first_after") <= timestamp + exposure),
    )
