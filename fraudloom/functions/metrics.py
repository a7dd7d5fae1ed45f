"""Classification metrics from confusion matrix counts. A metric is 0 when its denominator is 0."""

from pyspark.sql import Column

from fraudloom.functions.exact import ratio_or_zero


def f1_score(tp: Column, fp: Column, fn: Column, digits: int | None = None) -> Column:
    """Compute the harmonic mean of precision and recall directly from the counts."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn, digits)


def precision_recall(
    tp: Column, fp: Column, fn: Column, digits: int | None = None
) -> dict[str, Column]:
    """Return the ``precision_score`` and ``recall_score`` columns."""
    return {
        "precision_score": ratio_or_zero(tp, tp + fp, digits),
        "recall_score": ratio_or_zero(tp, tp + fn, digits),
    }


def precision_recall_f1(
    tp: Column, fp: Column, fn: Column, digits: int | None = None
) -> dict[str, Column]:
    """Return the ``precision_score``, ``recall_score`` and ``f1_score`` columns."""
    return {
        **precision_recall(tp, fp, fn, digits),
        "f1_score": f1_score(tp, fp, fn, digits),
    }
