"""Gradient-boosted trees that do not depend on how the training rows are partitioned.

Spark's built-in GBT samples split candidates by row position, and floating-point rounding breaks ties between equally
good splits. This module instead bins the features up front and fits regression ``trees`` to residuals that are
quantised so that their sums are exact in any order.
"""

import math
import sys
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import DataFrame

from fraudloom.operators.relational import sample_by_hash
from fraudloom.operators.trees import Tree, fit_tree, pack_rows
from fraudloom.scratch import Scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TREES = 10
TREE_DEPTH = 4
MIN_LEAF_ROWS = 10
STEP_SIZE = 0.3
# Sample size for computing bin edges. The trees are still trained on all rows.
BINNING_SAMPLE_ROWS = 200_000

# Fraud is concentrated in the tails, so the bins get narrower towards both ends.
_BIN_QUANTILES = 1 / (1 + np.exp(np.linspace(6.5, -6.5, 61)))
_RESIDUAL_STEPS = 128
# Replaces missing feature values. It sorts below every real value and gets its own bin.
_MISSING_SENTINEL = -1e30


class BoostingResult(NamedTuple):
    """A fitted ``model`` that adds a ``probability`` column, and its normalised feature importances."""

    model: PipelineModel
    importances: list[float]


def fit_boosted_trees(train_df: DataFrame, features: Sequence[str]) -> BoostingResult:
    """Minimise the logistic loss on a 0/1 ``label``. Features are SQL expressions; rows need a ``transaction_id``."""
    columns = {
        f"feature_{index}": f"coalesce(double({feature}), {_MISSING_SENTINEL})"
        for index, feature in enumerate(features)
    }
    preprocessor = _make_column_transformer(columns)
    bin_columns = [f"{name}_bin" for name in columns]
    bin_edges = _compute_bin_edges(preprocessor.transform(train_df), list(columns))
    stages = [
        preprocessor,
        Bucketizer(
            splitsArray=bin_edges, inputCols=list(columns), outputCols=bin_columns
        ),
    ]
    steps: list[tuple[float, Tree]] = []
    with Scratch(train_df.sparkSession) as scratch:
        blocks = scratch.keep(
            pack_rows(
                PipelineModel(stages).transform(train_df).select(*bin_columns, "label")
            )
        )
        for _ in range(NUM_TREES):
            tree = fit_tree(
                blocks,
                len(bin_columns),
                partial(_compute_residuals, tuple(steps)),
                TREE_DEPTH,
                MIN_LEAF_ROWS,
            )
            steps.append((STEP_SIZE if steps else 1, tree))
    gains = sum(tree.explained() for _, tree in steps)
    margin = " + ".join(
        f"{weight} * {tree.as_sql(bin_columns)}" for weight, tree in steps
    )
    model = PipelineModel(
        [
            *stages,
            _make_column_transformer(
                {"probability": f"1 / (1 + exp(-2 * ({margin})))"}
            ),
        ]
    )
    return BoostingResult(model, (gains / (gains.sum() or 1)).tolist())


def _compute_residuals(
    steps: Sequence[tuple[float, Tree]], columns: np.ndarray
) -> np.ndarray:
    signed_labels = 2.0 * columns[-1] - 1
    if not steps:
        return signed_labels
    margin = sum(weight * tree.means[tree.leaves(columns)] for weight, tree in steps)
    return (
        np.rint(
            4
            * signed_labels
            / (1 + np.exp(2 * signed_labels * margin))
            * _RESIDUAL_STEPS
        )
        / _RESIDUAL_STEPS
    )


def _make_column_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _compute_bin_edges(df: DataFrame, columns: list[str]) -> list[list[float]]:
    sample = (
        sample_by_hash(df, ["transaction_id"], BINNING_SAMPLE_ROWS)
        .select(*columns)
        .toArrow()
    )
    quantiles = (
        np.quantile(values, _BIN_QUANTILES, method="higher")
        for values in sample.columns
    )
    return [
        [
            -math.inf,
            *np.union1d(
                edges.clip(_MISSING_SENTINEL / 2), _MISSING_SENTINEL / 2
            ).tolist(),
            math.inf,
        ]
        for edges in quantiles
    ]
