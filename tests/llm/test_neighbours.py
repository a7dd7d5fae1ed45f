from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudloom.llm.neighbours import with_comparisons, with_next_document
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    make_documents_df,
    collect_in_id_order,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "b"),
    (None, "a"),
    (3, "x"),
    (3, "y"),
    (99, "top"),
    (99, "also top"),
]


@pytest.mark.parametrize("rows", [[], [(None, None)], EDGE_CASE_ROWS], ids=len)
def test_neighbours_form_single_cycle_with_null_or_duplicate_ids(spark, rows):
    corpus = with_conflicting_columns(
        spark.createDataFrame(document_table((*row, None) for row in rows))
    )
    sorted_rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is not None, *row),
    )
    expected = [
        (*row, sorted_rows[index - 1][1]) for index, row in enumerate(sorted_rows)
    ]
    assert Counter(
        records(with_next_document(corpus), "doc_id", "text", "next_text")
    ) == Counter(expected)


def test_partitions_are_balanced_by_bytes_when_text_lengths_are_skewed(spark):
    paired_df = with_next_document(
        make_documents_df(spark, ["short"] * 2000 + ["long " * 1000] * 400),
        task_bytes=150_000,
    )
    partition_sizes_df = paired_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("next_text")).alias("load")
    )
    sizes = [size for size, in records(partition_sizes_df, "load")]
    assert len(sizes) > 16 and max(sizes) < 300_000


def test_compares_text_with_neighbour_and_truncated_version(spark):
    text = prose(1, 20)
    paired_df = with_next_document(
        make_documents_df(spark, [text, text + "!!", prose(2, 20)])
    )
    compared_df = with_comparisons(
        paired_df.withColumn("cut_text", F.substr("text", F.lit(4))), "next", "cut"
    )
    assert collect_in_id_order(compared_df, "distance_next") == [None, 2, None]
    assert collect_in_id_order(compared_df, "distance_cut") == [3, 3, 3]
    assert [
        similarity > 0.9 for similarity in collect_in_id_order(compared_df, "near_next")
    ] == [False, True, False]
