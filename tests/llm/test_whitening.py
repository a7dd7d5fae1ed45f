"""Compare whitening with a reference that uses NumPy's eigenvalue solver and exact integer arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import queries, whitening
from tests.llm.corpus import store, with_conflicting_columns


def embedding_table(
    vectors, first_id: int = 0, entry_type: pa.DataType = pa.float32()
) -> pa.Table:
    ids = pa.array(range(first_id, first_id + len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(entry_type))}
    )


def assert_equals_brute_force(
    result_df, vectors: dict[int, list[float]], num_components: int
) -> None:
    quantized = np.array(
        [
            [math.floor(64 * entry) + 1_000_000 for entry in vectors[key]]
            for key in sorted(vectors)
        ]
    )
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled_deviations / len(quantized)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(quantized))
    top_eigenvalues = eigenvalues[::-1][:num_components]
    expected = (
        centred @ eigenvectors[:, ::-1][:, :num_components] / np.sqrt(top_eigenvalues)
    )
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(quantized), num_components)
        for name in table.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == sorted(vectors)
    assert (actual["component"] == np.arange(1, num_components + 1)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (
        actual["deviation"] == np.square(scaled_deviations).sum(axis=1, keepdims=True)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"], expected * signs, atol=1e-9)
    np.testing.assert_allclose(
        actual["explained"][-1], top_eigenvalues / eigenvalues.sum(), rtol=1e-10
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-11
    )


def test_whitened_sample_embeddings_match_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert_equals_brute_force(
        queries.whitened_embeddings(spark, str(data_root / "sf0.01")), vectors, 32
    )


def test_excludes_invalid_vectors_and_zero_variance_components(spark, tmp_path):
    independent = np.random.default_rng(1).integers(-99, 99, (40, 3)) / 64
    valid = np.column_stack(
        [independent, independent[:, 0] + independent[:, 1], np.ones(40)]
    ).tolist()
    valid += valid[:5]
    invalid = [
        None,
        [],
        [1.0],
        *([0, 0, value, 0, 0] for value in (None, math.nan, math.inf, -math.inf, 3e38)),
    ]
    data_dir = store(
        tmp_path,
        "embeddings",
        embedding_table(valid),
        embedding_table(invalid, first_id=100),
    )
    assert_equals_brute_force(
        queries.whitened_embeddings(spark, data_dir), dict(enumerate(valid)), 3
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_zero_variance_input_returns_no_rows(spark, tmp_path, vectors):
    assert (
        queries.whitened_embeddings(
            spark, store(tmp_path, "embeddings", embedding_table(vectors))
        ).collect()
        == []
    )


def test_cholesky_factor_is_rank_revealing_and_triangular_in_pivot_order():
    basis = np.random.default_rng(2).normal(size=(9, 5))
    factor = whitening.pivoted_cholesky(basis @ basis.T)
    np.testing.assert_allclose(factor @ factor.T, basis @ basis.T, atol=1e-12)
    assert (factor == 0).sum(axis=0).tolist() == [0, 1, 2, 3, 4]
    assert (np.diff(np.abs(factor).max(axis=0)) < 0).all()


def test_whitening_is_numerically_stable_for_extreme_scales_and_offsets(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * np.logspace(
        -10, 10, 6
    ) + [0, 0, 0, 1e9, 0, 0]
    df = spark.createDataFrame(
        embedding_table([*vectors, None], entry_type=pa.float64())
    )
    df = with_conflicting_columns(df).withColumn("vector", F.lit("mine"))
    model = whitening.fit(df, df.embedding)
    *whitened, null_result = [
        vector
        for (vector,) in df.orderBy("vec_id")
        .select(model.whiten(df.embedding))
        .collect()
    ]
    assert null_result is None
    np.testing.assert_allclose(
        np.cov(np.transpose(whitened), bias=True), np.eye(6), atol=1e-9
    )
    assert whitening.identity_error(df, df.embedding, model) < 1e-9
    assert (
        whitening.identity_error(df, F.transform(df.embedding, lambda x: 2 * x), model)
        > 2.5
    )


def test_components_are_orthonormal_for_repeated_eigenvalues(spark):
    df = spark.createDataFrame(
        embedding_table([*np.eye(3), *-np.eye(3)], entry_type=pa.float64())
    )
    model = whitening.fit(df, df.embedding, max_components=2)
    np.testing.assert_allclose(
        model.components.T @ model.components, np.eye(2), atol=1e-15
    )
    np.testing.assert_allclose(model.explained, [1 / 3, 1 / 3])


@pytest.mark.parametrize("components", [5, 2])
def test_loaded_model_reconstruction_error_equals_unexplained_variance(
    spark, components
):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + 7
    df = spark.createDataFrame(
        embedding_table([*vectors, None, [1.0]], entry_type=pa.float64())
    )
    model = whitening.fit(df, df.embedding, components)
    restored_col = whitening.Whitening.from_json(model.to_json()).restore(
        model.whiten(df.embedding)
    )
    *restored, null_result, short_result = [
        vector for (vector,) in df.orderBy("vec_id").select(restored_col).collect()
    ]
    assert null_result is None and short_result is None
    reconstruction_error = np.square(vectors - restored).sum(axis=1).mean()
    assert reconstruction_error == pytest.approx(
        model.total_variance - model.eigenvalues.sum(), abs=1e-10
    )
