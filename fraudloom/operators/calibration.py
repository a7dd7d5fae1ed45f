"""Detector performance across a grid of candidate thresholds.

Transactions are never duplicated per threshold. Each is reduced to its *level*, the number of ascending thresholds that
its evidence passes. Levels are counted in one pass, and only that small aggregate is exploded over the grid.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import period_start
from fraudloom.functions.metrics import f1_score, precision_recall, precision_recall_f1
from fraudloom.operators.evaluation import is_labeled_as
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.skew import get_first_per_key, running_totals
from fraudloom.scratch import keep
from fraudloom.vocabulary import DRIFT, TRAVEL, VELOCITY, Archetype

OUTCOMES = ("tp", "fp", "fn")
METRIC_DIGITS = 4


@dataclass(frozen=True)
class Sweep:
    """Candidate thresholds for one detector's ``setting``.

    ``evidence`` is a SQL expression over the score table. It is compared to each threshold with ``>``, or with ``>=``
    if the sweep is ``inclusive``.
    """

    archetype: Archetype
    setting: str
    unit: str
    evidence: str
    thresholds: tuple[float, ...]
    inclusive: bool = False

    def __post_init__(self) -> None:
        if not self.thresholds or list(self.thresholds) != sorted(set(self.thresholds)):
            raise ValueError("a sweep needs strictly ascending thresholds")

    def level(self) -> Column:
        """Return the number of thresholds a transaction passes, or 0 if its evidence is null."""
        comparison = ">=" if self.inclusive else ">"
        indicators = (
            f"IF({self.evidence} {comparison} {float(threshold)}D, 1, 0)"
            for threshold in self.thresholds
        )
        return F.expr(" + ".join(indicators))

    def truth(self) -> Column:
        """Return whether a transaction is fraud of this archetype, or null if its two labels are inconclusive."""
        return F.col("labeled_fraud") & (
            F.col("labeled_fraud_type") == self.archetype.label
        )


# The default grid of operating points.
SPEED_SWEEP = Sweep(
    TRAVEL, "max_mph", "mph", "ground_speed_mph", (200, 300, 400, 500, 600, 700, 800)
)
COUNT_SWEEP = Sweep(
    VELOCITY,
    "min_count",
    "txn_count_60s",
    "txn_count_60s",
    (3, 5, 7, 8, 10, 12, 15, 20),
    True,
)
Z_SWEEP = Sweep(
    DRIFT, "max_z", "z_score_sigma", "abs(z_score)", (1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0)
)
SWEEPS = (SPEED_SWEEP, COUNT_SWEEP, Z_SWEEP)


def threshold_calibration(
    scores: DataFrame, sweeps: Sequence[Sweep] = SWEEPS
) -> DataFrame:
    """Compute TP, FP and FN counts, precision, recall and F1 at every threshold of every sweep."""
    return _sweep_outcomes(scores, sweeps).withColumns(
        precision_recall_f1(*map(F.col, OUTCOMES), METRIC_DIGITS)
    )


def combined_calibration(*parts: DataFrame) -> DataFrame:
    """Merge ``threshold_calibration`` results by summing their counts and recomputing the metrics."""
    grouped = union_by_name(parts).groupBy(
        "archetype", "threshold_value", "threshold_unit"
    )
    outcomes = grouped.agg(*(F.sum(outcome).alias(outcome) for outcome in OUTCOMES))
    return outcomes.withColumns(
        precision_recall_f1(*map(F.col, OUTCOMES), METRIC_DIGITS)
    )


def calibration_curves(calibration: DataFrame) -> DataFrame:
    """Return one curve per detector, ordered by threshold, and flag the point with the highest F1."""
    window = Window.partitionBy("archetype")
    return calibration.select(
        "archetype",
        F.coalesce(
            *(
                F.when(F.col("archetype") == s.archetype.name, s.archetype.title)
                for s in SWEEPS
            )
        ).alias("title"),
        "threshold_unit",
        F.row_number().over(window.orderBy("threshold_value")).alias("point_number"),
        "threshold_value",
        "precision_score",
        "recall_score",
        "f1_score",
        (
            F.row_number().over(window.orderBy(F.desc("f1_score"), "threshold_value"))
            == 1
        ).alias("is_best"),
    ).orderBy("archetype", "point_number")


def quarterly_recalibration(
    scores: DataFrame, sweeps: Sequence[Sweep] = SWEEPS
) -> DataFrame:
    """Run a walk-forward backtest: evaluate each quarter at the threshold with the best F1 on all earlier quarters."""
    with_quarter = scores.withColumn(
        "quarter_start", period_start("transaction_timestamp", "quarter")
    )
    train_window = Window.partitionBy("archetype", "threshold_value").orderBy(
        "quarter_start"
    )
    train_window = train_window.rowsBetween(Window.unboundedPreceding, -1)
    train_columns = {
        "train_f1": f1_score(
            *(F.sum(outcome).over(train_window) for outcome in OUTCOMES)
        ),
        "has_past": F.count("*").over(train_window) > 0,
    }
    candidates = (
        _sweep_outcomes(with_quarter, sweeps, by=["quarter_start"])
        .withColumns(train_columns)
        .filter("has_past")
    )
    best = get_first_per_key(
        candidates,
        ["quarter_start", "archetype"],
        [F.desc("train_f1"), "threshold_value"],
    )
    test_f1 = f1_score(*map(F.col, OUTCOMES)).alias("test_f1")
    return best.select(
        "quarter_start", "archetype", "threshold_value", "train_f1", *OUTCOMES, test_f1
    )


def joint_threshold_search(
    scores: DataFrame, sweeps: Sequence[Sweep] = SWEEPS
) -> DataFrame:
    """Compute the overall F1 for every combination of detector thresholds and flag the best one."""
    levels = {f"{sweep.setting}_level": sweep.level() for sweep in sweeps}
    level_counts = (
        scores.withColumns(levels)
        .groupBy(*levels)
        .agg(*_label_counts(F.col("labeled_fraud")))
    )
    # A zero-count row keeps the grid complete when there are no transactions.
    grid = level_counts.union(
        scores.sparkSession.range(1).select(*(F.lit(0) for _ in level_counts.columns))
    )
    is_flagged = F.lit(False)
    for sweep, level in zip(sweeps, levels, strict=True):
        index = f"{sweep.setting}_index"
        grid = grid.select(
            "*", F.posexplode(F.lit(list(sweep.thresholds))).alias(index, sweep.setting)
        )
        is_flagged |= F.col(level) > F.col(index)
    settings = [sweep.setting for sweep in sweeps]
    return (
        grid.groupBy(*settings)
        .agg(*_outcome_counts(is_flagged))
        .withColumn("f1_score", f1_score(*map(F.col, OUTCOMES)))
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1_score"), *settings)) == 1,
        )
    )


def full_precision_recall_curves(scores: DataFrame) -> DataFrame:
    """Compute each detector's precision and recall using every distinct evidence value as an inclusive threshold.

    Speeds are rounded to whole miles per hour. Positives with null evidence are false negatives at every threshold.
    """
    evidence = {
        TRAVEL: F.round("ground_speed_mph"),
        VELOCITY: F.col("txn_count_60s"),
        DRIFT: F.abs("z_score"),
    }
    observations = (
        F.struct(
            F.lit(archetype.name).alias("archetype"),
            value.cast("double").alias("threshold_value"),
            is_labeled_as(archetype).alias("truth"),
        )
        for archetype, value in evidence.items()
    )
    counts = keep(
        scores.select(F.inline(F.array(*observations)))
        .groupBy("archetype", "threshold_value")
        .agg(*_label_counts(F.col("truth")))
    )
    points = counts.filter(F.col("threshold_value").isNotNull()).withColumn(
        "descending", -F.col("threshold_value")
    )
    cumulative = running_totals(
        points,
        "archetype",
        ["descending"],
        {"tp": F.col("positives"), "fp": F.col("negatives")},
    )
    archetype_totals = counts.groupBy("archetype").agg(
        F.sum("positives").alias("all_positives")
    )
    return (
        cumulative.join(F.broadcast(archetype_totals), "archetype")
        .select(
            "archetype",
            "threshold_value",
            "tp",
            "fp",
            (F.col("all_positives") - F.col("tp")).alias("fn"),
        )
        .withColumns(precision_recall(*map(F.col, OUTCOMES)))
    )


def _sweep_outcomes(
    scores: DataFrame, sweeps: Sequence[Sweep], by: Sequence[str] = ()
) -> DataFrame:
    observations = F.array(
        *(
            F.struct(sweep.level().alias("level"), sweep.truth().alias("truth"))
            for sweep in sweeps
        )
    )
    level_counts = (
        scores.select(*by, F.posexplode(observations).alias("sweep", "observed"))
        .groupBy(*by, "sweep", "observed.level")
        .agg(*_label_counts(F.col("observed.truth")))
    )
    sweep_metadata = (
        F.struct(
            F.lit(sweep.archetype.name).alias("archetype"),
            F.lit(sweep.unit).alias("threshold_unit"),
            F.lit([float(threshold) for threshold in sweep.thresholds]).alias(
                "thresholds"
            ),
        )
        for sweep in sweeps
    )
    return (
        level_counts.withColumn("sweep", F.get(F.array(*sweep_metadata), "sweep"))
        .select(
            "*",
            "sweep.*",
            F.posexplode("sweep.thresholds").alias("index", "threshold_value"),
        )
        .groupBy(*by, "archetype", "threshold_value", "threshold_unit")
        .agg(*_outcome_counts(F.col("level") > F.col("index")))
    )


def _label_counts(label: Column) -> list[Column]:
    return [F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")]


def _outcome_counts(is_flagged: Column) -> list[Column]:
    """Build TP, FP and FN aggregates over the ``_label_counts`` columns, with ``is_flagged`` as the prediction."""
    outcomes = {
        "tp": (is_flagged, "positives"),
        "fp": (is_flagged, "negatives"),
        "fn": (~is_flagged, "positives"),
    }
    return [
        F.sum(F.when(condition, F.col(count)).otherwise(0)).alias(name)
        for name, (condition, count) in outcomes.items()
    ]
