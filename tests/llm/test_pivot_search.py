import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import pivot_search, queries
from tests.compare import assert_same_rows, records
from tests.llm.corpus import store


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_nearest_vectors_match_brute_force(spark, data_root, scale):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / scale / "embeddings.parquet")
        ).create_view("embeddings")
        expected = pa.table(connection.sql(queries.NEAREST_VECTORS_SQL))
    assert_same_rows(queries.nearest_vectors(spark, str(data_root / scale)), expected)


@pytest.mark.parametrize("largest", [3, 10**9])
def test_handles_ties_duplicates_and_large_values_across_blocks(spark, largest):
    vectors = np.random.default_rng(0).integers(-largest, largest, (600, 3))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(600), "vector": vectors.tolist(), "tile": ["mine"] * 600}
        )
    )
    result_df = pivot_search.top_inner_products(
        df.filter("vec_id % 20 = 0"), df, k=5, block_rows=128
    )
    expected = []
    for query_id in range(0, 600, 20):
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert sorted(records(result_df)) == expected


def test_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (20, 16)).repeat(200, axis=0) + rng.integers(
        -2, 3, (4000, 16)
    )
    distances = np.linalg.norm(
        vectors - pivot_search.select_farthest_pivots(vectors, 32)[:, None], axis=2
    ).astype(np.float32)
    block = pivot_search.VectorBlock(
        np.arange(4000), vectors, np.square(vectors).sum(axis=1), distances
    )
    query_block = pivot_search.VectorBlock(
        *(field[::100] for field in block[:3]), distances[:, ::100]
    )
    results = list(pivot_search.top_k_in_block(query_block, block, 10))
    for query_id, (_, scores, _) in zip(query_block.ids, results):
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[query_id], query_id), reverse=True)[
                :10
            ]
        )
    assert np.mean([n_evaluated for *_, n_evaluated in results]) < 600


def test_search_probes_few_cells_and_returns_exact_top_k_for_clustered_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    probe_counts = []
    original_search = pivot_search._best
    vectors = rng.choice([-40, 40], (12, 24)).repeat(250, axis=0) + rng.integers(
        -2, 3, (3000, 24)
    )

    def spy_on_search(probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return original_search(probes_df, *args, **kwargs)

    monkeypatch.setattr(pivot_search, "_best", spy_on_search)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "vector": vectors.tolist()})
    )
    result_df = pivot_search.top_inner_products(
        df.filter("vec_id % 50 = 0"), df, k=5, block_rows=250
    )
    scores = vectors[::50] @ vectors.T
    scores[range(60), range(0, 3000, 50)] = scores.min() - 1
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5].ravel().tolist()
    assert [
        vec_id for (vec_id,) in records(result_df.orderBy("query_id", "rank"), "vec_id")
    ] == expected
    assert probe_counts[-1] < 60 * 12 / 4


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark, tmp_path):
    vectors = {0: [1.0, -0.01], 1: [0.5], 2: [], 3: [0.0, 1.0, 9.0], None: [1.0, 1.0]}
    vectors |= {20: None, 40: [math.nan, 1.0], 4: [math.inf, 1.0], 5: [None, 1.0]}
    table = pa.table(
        {
            "vec_id": list(vectors),
            "embedding": pa.array(vectors.values(), pa.list_(pa.float32())),
        }
    )
    result_df = queries.nearest_vectors(
        spark, store(tmp_path, "embeddings", table, table[:2])
    )
    assert sorted(records(result_df)) == [
        (0, 1, 1, 2048),
        (0, 2, 1, 2048),
        (0, 3, 2, 0),
        (0, 4, 3, -64),
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_returns_no_rows_without_other_vectors(spark, count):
    df = spark.range(count).select(
        F.col("id").alias("vec_id"), F.array("id").alias("vector")
    )
    assert pivot_search.top_inner_products(df, df).isEmpty()
