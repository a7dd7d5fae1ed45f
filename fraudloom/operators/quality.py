"""Data-quality checks: not null, unique, and accepted values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.relational import union_by_name
from fraudloom.operators.sieve import build_duplicate_filter
from fraudloom.vocabulary import (
    ARCHETYPES,
    DISPOSITIONS,
    DRIFT,
    OVERALL,
    TIERS,
    TRAVEL,
    VELOCITY,
)


@dataclass(frozen=True)
class Expectations:
    """Column-level constraints for one table."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


INPUT_EXPECTATIONS = {
    "raw_transactions": Expectations(
        not_null=(
            "transaction_id",
            "user_id",
            "txn_timestamp",
            "amount",
            "latitude",
            "longitude",
            "ingested_at",
        ),
        unique=("transaction_id",),
        accepted_values={
            "fraud_type": tuple(archetype.label for archetype in ARCHETYPES)
        },
    ),
    "user_profiles": Expectations(not_null=("user_id",), unique=("user_id",)),
    "triage_decisions": Expectations(
        not_null=("decision_id", "transaction_id", "disposition", "decided_at"),
        unique=("decision_id",),
        accepted_values={"disposition": DISPOSITIONS},
    ),
}

WAREHOUSE_EXPECTATIONS = {
    "stage_transactions": Expectations(
        not_null=(
            "transaction_id",
            "user_id",
            "transaction_timestamp",
            "amount",
            "latitude",
            "longitude",
        ),
        unique=("transaction_id",),
    ),
    "stage_user_profiles": Expectations(not_null=("user_id",), unique=("user_id",)),
    "detect_impossible_travel": Expectations(not_null=("transaction_id", TRAVEL.flag)),
    "detect_velocity_spikes": Expectations(not_null=("transaction_id", VELOCITY.flag)),
    "detect_behavioral_drift": Expectations(not_null=("transaction_id", DRIFT.flag)),
    "risk_scores": Expectations(
        not_null=("transaction_id", "risk_score", "risk_tier"),
        unique=("transaction_id",),
        accepted_values={"risk_tier": TIERS},
    ),
    "user_risk_profiles": Expectations(
        not_null=("user_id", "user_risk_tier"),
        unique=("user_id",),
        accepted_values={"user_risk_tier": TIERS},
    ),
    "fraud_attribution": Expectations(
        not_null=("transaction_id", "primary_fraud_attribution")
    ),
    "model_evaluation": Expectations(
        not_null=("archetype", "precision_score", "recall_score", "f1_score"),
        unique=("archetype",),
        accepted_values={
            "archetype": (OVERALL, *(archetype.name for archetype in ARCHETYPES))
        },
    ),
    "threshold_calibration": Expectations(not_null=("archetype", "threshold_value")),
}


def quality_report(
    tables: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectations] = WAREHOUSE_EXPECTATIONS,
) -> DataFrame:
    """Return one row per check, with ``failures`` counting null rows, duplicated values or distinct invalid values.

    All not-null checks on a table share one scan; every other check reads only its own column.
    """
    results = []
    for table_name, table_expectations in expectations.items():
        df = tables[table_name]
        checks = (
            [("not_null", count_nulls(df, table_expectations.not_null))]
            if table_expectations.not_null
            else []
        )
        checks += [
            ("unique", _count_failures(find_duplicate_values(df, column), column))
            for column in table_expectations.unique
        ]
        checks += [
            (
                "accepted_values",
                _count_failures(
                    find_invalid_values(df, column, accepted_values), column
                ),
            )
            for column, accepted_values in table_expectations.accepted_values.items()
        ]
        results += [
            counts.select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                F.lit(check).alias("check_name"),
                "failures",
            )
            for check, counts in checks
        ]
    return union_by_name(results).withColumn("passed", F.col("failures") == 0)


def quality_failures(
    tables: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectations] = WAREHOUSE_EXPECTATIONS,
) -> DataFrame:
    """Return the details of each failed check: every ``row_key`` with its ``bad_value`` and record count.

    The row key is the table's first column. A duplicated value is listed once, under its minimum row key. All
    row-level checks on a table share one scan, which emits only the failures.
    """
    failures = {
        name: _check_expectations(tables[name], table_expectations)
        for name, table_expectations in expectations.items()
    }
    return union_table_findings(
        {name: union_by_name(dfs) for name, dfs in failures.items() if dfs}
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count as ``failures``."""
    counts = df.agg(
        *(F.count_if(F.col(column).isNull()).alias(column) for column in columns)
    )
    return counts.unpivot([], list(columns), "column_name", "failures")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values as ``key_value``, with their record counts."""
    counts = _count_values(_find_duplicate_candidates(df, column), column, "key_value")
    return counts.filter(F.col("n_records") > 1)


def find_invalid_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return non-null values outside ``accepted_values`` as ``bad_value``, with their record counts."""
    return _count_values(
        df.filter(~F.col(column).isin(*accepted_values)), column, "bad_value"
    )


def union_table_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union the findings for several tables, tagging each row with its ``table_name``."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in findings.items()
    )


def _check_expectations(df: DataFrame, expectations: Expectations) -> list[DataFrame]:
    key = F.col(df.columns[0]).cast("string")
    record_count = F.count("*").alias("n_records")

    def build_failure(column: str, check: str, row_key: Column) -> Column:
        name_fields = F.lit(column).alias("column_name"), F.lit(check).alias(
            "check_name"
        )
        return F.struct(
            *name_fields,
            row_key.alias("row_key"),
            F.col(column).cast("string").alias("bad_value")
        )

    row_checks = [
        F.when(F.col(column).isNull(), build_failure(column, "not_null", key))
        for column in expectations.not_null
    ]
    row_checks += [
        F.when(
            ~F.col(column).isin(*accepted_values),
            build_failure(column, "accepted_values", key),
        )
        for column, accepted_values in expectations.accepted_values.items()
    ]
    results = [
        _find_duplicate_candidates(df.dropna(subset=column), column)
        .groupBy(column)
        .agg(build_failure(column, "unique", F.min(key)).alias("failure"), record_count)
        .filter(F.col("n_records") > 1)
        for column in expectations.unique
    ]
    if row_checks:
        row_failures = df.select(
            F.explode(F.array_compact(F.array(*row_checks))).alias("failure")
        )
        results.append(row_failures.groupBy("failure").agg(record_count))
    return [result.select("failure.*", "n_records") for result in results]


def _find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(F.col(column).isNotNull())
    return build_duplicate_filter(non_null_df, [column]).passing(non_null_df)


def _count_values(df: DataFrame, column: str, value_alias: str) -> DataFrame:
    counts = df.groupBy(F.col(column).alias(value_alias)).agg(
        F.count("*").alias("n_records")
    )
    return counts.select(F.lit(column).alias("column_name"), "*")


def _count_failures(findings: DataFrame, column: str) -> DataFrame:
    return findings.agg(
        F.lit(column).alias("column_name"), F.count("*").alias("failures")
    )
