import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import quality, queries
from tests.compare import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    make_documents_df,
    collect_in_id_order,
    prose,
    store,
    with_conflicting_columns,
)


def labels(quality_by_id: dict) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return pa.table([list(quality_by_id), list(quality_by_id.values())], schema=schema)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_high_recall_for_both_classes_on_held_out_documents(spark, data_root):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    }
    rows = queries.quality_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.98


def test_scores_match_reference_formula_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    n_features = len(quality.STATISTICS)
    samples_by_class = [
        rng.normal(0.1, 1.1, (80, n_features)),
        rng.normal(0, 1, (200, n_features)),
    ]
    features = np.vstack(samples_by_class)
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class
    ) / len(features)
    densities = []
    for samples in samples_by_class:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + (
            0.2 * np.trace(blended_cov) / n_features + 0.06**2
        ) * np.eye(n_features)
        deviations = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    table = pa.table(
        {
            "doc_id": range(280),
            "statistics": features.tolist(),
            "label": [0] * 80 + [1] * 200,
        }
    )
    for n_partitions in (1, 5):
        examples_df = spark.createDataFrame(table).repartition(n_partitions)
        scored_df = examples_df.withColumn(
            "score", quality.train(examples_df, 0.3, 0.2).score(F.col("statistics"))
        )
        assert collect_in_id_order(scored_df, "score") == pytest.approx(
            densities[1] / sum(densities)
        )


def test_held_out_labels_do_not_leak_and_edge_case_texts_are_scored(spark, tmp_path):
    # Every fourth text is deliberately corrupted.
    texts = [
        prose(n).replace(" ", "### ") if n % 4 == 0 else prose(n) for n in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(0, 4000)]
    true_labels = {n: int(n % 4 > 0) for n in range(60)} | {61: None, None: 0, 999: 1}
    flipped_labels = true_labels | {
        n: 1 - true_labels[n] for n in range(60) if is_held_out(n)
    }
    scores = []
    for name, quality_by_id in (("true", true_labels), ("flipped", flipped_labels)):
        store(tmp_path / name, "labels", labels(quality_by_id))
        data_dir = store(
            tmp_path / name,
            "documents",
            document_table((n, text, None) for n, text in enumerate(texts)),
        )
        scores.append(
            collect_by_key(queries.quality_scores(spark, data_dir), "score", "doc_id")
        )
    assert scores[0] == pytest.approx(scores[1])
    assert len(scores[0]) == len(texts) and all(
        0 <= score <= 1 for score in scores[0].values()
    )
    assert [int(scores[0][n] >= 0.5) for n in range(60)] == [
        true_labels[n] for n in range(60)
    ]


@pytest.mark.parametrize(
    ("qualities", "score"), [({}, 0.5), ({0: 1, 1: 1}, 0.75), ({0: 0, 1: 0}, 0.25)]
)
def test_scores_fall_back_to_prior_when_class_is_missing(spark, qualities, score):
    corpus = with_conflicting_columns(make_documents_df(spark, ["a b", "c", None]))
    labels_df = spark.createDataFrame(labels(qualities)).toDF("doc_id", "label")
    statistics_df = queries.compute_document_statistics(corpus)
    model = quality.train(statistics_df.join(labels_df, "doc_id"))
    assert (
        records(statistics_df.select(model.score(F.col("statistics"))))
        == [(pytest.approx(score),)] * 3
    )
    filtered_df = quality.filter_by_quality(corpus.union(corpus), model)
    assert (filtered_df.columns, filtered_df.count()) == (
        corpus.columns,
        6 * (score >= 0.5),
    )


def test_computing_statistics_for_labelled_documents_only_yields_same_model(
    spark, skewed_spark
):
    # Every fourth text is deliberately corrupted.
    texts = [
        prose(n).replace(" ", "### ") if n % 4 == 0 else prose(n) for n in range(60)
    ]
    true_labels = {n: int(n % 4 > 0) for n in range(30)}
    scores = []
    for session, expected_count in (
        (spark, sum(not is_held_out(n) for n in true_labels)),
        (skewed_spark, len(texts)),
    ):
        corpus = with_conflicting_columns(make_documents_df(session, texts))
        labels_df = session.createDataFrame(labels(true_labels))
        training_df = queries.select_training_documents(corpus, labels_df)
        assert training_df.count() == expected_count
        score = queries.train_quality_model(
            queries.compute_document_statistics(training_df), labels_df
        ).score(F.col("statistics"))
        scores.append(
            collect_in_id_order(
                queries.compute_document_statistics(corpus).withColumn("score", score),
                "score",
            )
        )
    assert scores[0] == pytest.approx(scores[1])


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    store(tmp_path, "labels", labels({1: 1}))
    assert queries.quality_scores(
        spark, store(tmp_path, "documents", document_table([]))
    ).isEmpty()
