"""Reconcile every delivered record in a stored warehouse from staging to export, without modifying its tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom import filesystem
from fraudloom.functions.clock import timestamp_ntz_literal, period_start
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.validation import valid_transactions
from fraudloom.plans.warehouse import EXPORT_PREFIX, Warehouse
from fraudloom.scratch import keep
from fraudloom.sources.tables import TableNotFoundError, read_table
from fraudloom.vocabulary import CRITICAL

_COUNT_COLUMNS = (
    "staged",
    "valid",
    "scored",
    "late",
    "waiting",
    "without_profile",
    "critical_alerts",
    "exported_risk_score",
)

log = logging.getLogger(__name__)


def audit(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Export the stored gold tables and reconcile inputs, scores and the export by transaction month.

    Each ``staged`` row in the current inputs is counted as ``rejected`` (incomplete or duplicate), ``scored``,
    ``late`` (an incremental run would skip it) or ``waiting`` for the next run. ``without_profile`` and
    ``critical_alerts`` are subsets of ``scored``, and ``exported_risk_score`` sums the scores in the exported files.
    """
    raw = warehouse.raw_transactions().read()
    tables = warehouse.publish()
    if "stage_user_profiles" not in tables:
        raise TableNotFoundError(
            f"the user profiles of {warehouse.root} cannot be read"
        )
    warehouse.export(export_dir)
    event_time = F.col("transaction_timestamp")
    watermark = warehouse.detectors.last_run().mark
    month = period_start(event_time, "month").alias("month")
    behind_watermark = (
        event_time <= timestamp_ntz_literal(watermark) if watermark else F.lit(False)
    ).alias("is_passed")
    is_scored = F.col("is_critical").isNotNull()
    is_behind_watermark = F.col("is_passed")

    stored_scores = tables["risk_scores"].select(
        "transaction_id", (F.col("risk_tier") == CRITICAL).alias("is_critical")
    )
    profiled_users = (
        tables["stage_user_profiles"]
        .select("user_id", F.lit(True).alias("has_profile"))
        .distinct()
    )
    user_counts = (
        valid_transactions(raw)
        .select("transaction_id", "user_id", month, behind_watermark)
        .join(stored_scores, "transaction_id", "left")
        .groupBy("month", "user_id")
        .agg(
            F.count("*").alias("valid"),
            F.count_if(is_scored).alias("scored"),
            F.count_if(~is_scored & is_behind_watermark).alias("late"),
            F.count_if(~is_scored & ~is_behind_watermark).alias("waiting"),
            F.count_if("is_critical").alias("critical_alerts"),
        )
        .join(profiled_users, "user_id", "left")
        .withColumn(
            "without_profile", F.when(F.col("has_profile").isNull(), F.col("scored"))
        )
    )
    staged = tables["stage_transactions"].select(month, F.lit(1).alias("staged"))
    exported = read_table(
        warehouse.spark, filesystem.join(export_dir, f"{EXPORT_PREFIX}risk_scores")
    )
    combined = union_by_name(
        [
            staged,
            user_counts,
            exported.select(month, F.col("risk_score").alias("exported_risk_score")),
        ]
    )
    monthly_totals = keep(
        combined.groupBy("month").agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
        )
    )
    if late_count := monthly_totals.agg(F.sum("late")).first()[0]:
        log.warning(
            "an appending run would not judge %d late transactions; a full refresh would",
            late_count,
        )
    return monthly_totals.withColumn(
        "valid", F.col("staged") - F.col("valid")
    ).withColumnRenamed("valid", "rejected")
