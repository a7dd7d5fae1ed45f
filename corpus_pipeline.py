"""Corpus preparation pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
their input columns, including extra ones. Every stage processes texts without truncation and returns an empty table for
empty input. Stored rows are unordered, so the ``slot`` and ``position`` columns define the training order.
"""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.llm import mixing, quality, queries, secret_scan, simhash
from fraudloom.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``labels`` and drop rejected documents. Without labels, all rows are kept.

    Null text is treated as empty, and duplicate rows get the same prediction.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    with Scratch(spark) as scratch:
        stats_df = scratch.keep(
            queries.compute_document_statistics(
                queries.select_training_documents(docs, labels)
            )
        )
        model = queries.train_quality_model(stats_df, labels)
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[SECRET]`` and update ``n_chars``. No rows are dropped, and null text stays null."""
    return secret_scan.redact_secrets(
        docs, secret_scan.build_identifier_dictionary(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, identifying each copy in ``draw``.

    Null is treated as a separate source, and texts without words are never sampled.
    """
    return mixing.sample_documents(docs, queries.plan_corpus_mix(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each sample independently as piece ids and verify the decoding round trip. Null text gives null ids."""
    return queries.encoded_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate result is written as Parquet under ``spark.checkpoint.dir`` and deleted once the next is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_scratch = None
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        scratch = Scratch(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return final_stage(spark, docs, sf_dir)
