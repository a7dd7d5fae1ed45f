"""Card-testing rings: connected components of users whose cards were tested at the same merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.components import connected_components, with_min_neighbour
from fraudloom.operators.joins import join_lookup
from fraudloom.scratch import keep
from fraudloom.vocabulary import VELOCITY


def card_testing_rings(scores: DataFrame) -> DataFrame:
    """Return one row per user with a velocity alert, with the ring's ID, user count and velocity alert count.

    The ring ID is its minimum user ID. Merchant names are matched exactly, and null or empty names create no edges.
    """
    alert_counts = keep(
        scores.filter(VELOCITY.flag)
        .groupBy("user_id", "merchant_name")
        .agg(F.count("*").alias("alerts"))
    )
    merchant_edges = (
        alert_counts.filter(F.col("merchant_name") != "")
        .select("merchant_name", "user_id")
        .toDF("node", "neighbour")
    )
    # Linking each user to the merchant's minimum user ID yields the same components as linking all pairs.
    user_edges = with_min_neighbour(merchant_edges).select("neighbour", "least")
    members = keep(
        alert_counts.groupBy("user_id")
        .agg(F.sum("alerts").alias("alerts"))
        .join(
            connected_components(user_edges).toDF("user_id", "ring_id"),
            "user_id",
            "left",
        )
        .withColumn("ring_id", F.coalesce("ring_id", "user_id"))
    )
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"), F.sum("alerts").alias("ring_alerts")
    )
    return join_lookup(members, rings, "ring_id", ["user_id"], "inner").select(
        "user_id", *rings.columns
    )
