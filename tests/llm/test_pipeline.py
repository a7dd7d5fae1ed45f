from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fraudloom.llm import queries
from fraudloom.scratch import keep
from tests.compare import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    prose,
    store,
    with_conflicting_columns,
)

# The secret is fake, and the low-quality texts are deliberately corrupted.
SECRET = "0123abcd" * 5
LOW_QUALITY_TEXTS = {n: prose(n).replace(" ", "$$$ ") for n in range(100, 120)}
CLEAN_TEXTS = {n: prose(n, 4 + n) for n in range(40)}


def write_input_tables(tmp_path, rows: list[tuple], quality_by_id: dict) -> str:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    store(
        tmp_path,
        "labels",
        pa.table([list(quality_by_id), list(quality_by_id.values())], schema=schema),
    )
    return store(tmp_path, "documents", document_table(rows))


def stage_results(spark, data_dir: str) -> list:
    results = [
        with_conflicting_columns(
            queries.read_table(spark, data_dir, "documents")
        ).withColumn("Draw", F.lit(1))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(keep(stage(spark, results[-1], data_dir)))
    assert all(
        result.drop("draw_").dtypes == results[0].dtypes for result in results[:-1]
    )
    return results[1:]


def test_each_stage_produces_expected_output(spark, tmp_path):
    text_with_secret = f'{prose(50, 30)} Set token = "{SECRET}" there.'
    texts = (
        CLEAN_TEXTS
        | LOW_QUALITY_TEXTS
        | {50: text_with_secret, 60: CLEAN_TEXTS[1], 61: CLEAN_TEXTS[39] + " Yes."}
    )
    rows = [
        (n, text, "small" if n in (0, 50) else "large") for n, text in texts.items()
    ]
    data_dir = write_input_tables(
        tmp_path,
        rows,
        dict.fromkeys(CLEAN_TEXTS, 1) | dict.fromkeys(LOW_QUALITY_TEXTS, 0),
    )
    filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = stage_results(
        spark, data_dir
    )
    assert (
        collect_by_key(filtered_df, "text", "doc_id").keys()
        == texts.keys() - LOW_QUALITY_TEXTS.keys()
    )
    assert collect_by_key(deduplicated_df, "text", "doc_id") == CLEAN_TEXTS | {
        50: text_with_secret
    }
    assert collect_by_key(redacted_df, "text", "doc_id") == CLEAN_TEXTS | {
        50: text_with_secret.replace(SECRET, "[SECRET]")
    }
    sample_counts = Counter(records(mixed_df, "doc_id"))
    assert (
        sample_counts[0,] == sample_counts[50,] == 3
        and len(sample_counts) < redacted_df.count()
    )
    assert Counter(records(encoded_df.filter("round_trip"), "doc_id")) == sample_counts
    scheduled_df = queries.plan_corpus_mix(redacted_df).pieces.filter(
        "first_word = 0 AND mostly_taken"
    )
    order_cols = "slot", "position", "epoch", "doc_id"
    assert sorted(records(keep(encoded_df.repartition(5)), *order_cols)) == sorted(
        records(scheduled_df, *order_cols)
    )
    assert encoded_df.filter("doc_id = 50").select("token_ids").distinct().count() == 3
    assert sorted(records(corpus_pipeline.run(spark, data_dir))) == sorted(
        records(encoded_df)
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_pipeline_handles_edge_cases_duplicates_and_empty_input(
    spark, tmp_path, copies
):
    rows = [
        *((n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 3000)])),
        (None, prose(2), None),
    ]
    *_, encoded_df = stage_results(
        spark, write_input_tables(tmp_path, rows * copies, {})
    )
    expected = [
        (doc_id, True) for doc_id, text, _ in rows if copies and (text or "").strip()
    ]
    assert Counter(records(encoded_df, "doc_id", "round_trip")) == Counter(expected)
