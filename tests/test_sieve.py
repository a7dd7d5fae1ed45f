"""Tests that finding duplicates with a Bloom prefilter gives the same results as a full shuffle."""

import pyarrow.parquet as pq
import pytest

from fraudloom.operators import sieve, validation
from fraudloom.operators.joins import semi_join
from fraudloom.operators.skew import get_first_per_key
from fraudloom.queries import derived
from fraudloom.sources.inputs import LINEAGE_SCHEMA, get_input_source
from fraudloom.sources.tables import replace_table
from tests.builders import make_payment_burst, append_input_file
from tests.compare import assert_same_rows
from tests.shuffles import count_shuffled_rows, collect_shuffle_metrics


def with_reasons(spark, folder: str):
    raw_df = get_input_source(spark, folder, "raw_transactions").read(with_origin=True)
    return validation.with_quarantine_reason(raw_df, list(LINEAGE_SCHEMA))


@pytest.mark.parametrize(
    "repeats", [20, 1500], ids=["few", "more than the filter holds"]
)
def test_bloom_filter_does_not_change_results(sifting_spark, repeats):
    df = sifting_spark.range(2000 + repeats).selectExpr(
        "nullif(id % 2000, 7) AS key", "id"
    )
    lookup_df = sifting_spark.range(-20, repeats).selectExpr(
        "nullif(id, 7) AS key", "-id AS value"
    )
    assert_same_rows(
        sieve.deduplicate(df, ["key"], ["id"]), get_first_per_key(df, ["key"], ["id"])
    )
    assert_same_rows(
        sieve.bloom_semi_join(df, lookup_df.select("key")),
        semi_join(df, lookup_df.select("key")),
    )
    assert_same_rows(
        sieve.bloom_left_join(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("validate", [derived.valid, with_reasons])
def test_validation_shuffles_only_duplicate_rows(
    spark, sifting_spark, awkward_dir, tmp_path, validate
):
    assert_same_rows(validate(sifting_spark, awkward_dir), validate(spark, awkward_dir))
    append_input_file(
        tmp_path,
        "raw_transactions",
        [*make_payment_burst("t", 200), *make_payment_burst("t", 2)],
    )
    assert (
        0
        < count_shuffled_rows(
            "merchant_name",
            collect_shuffle_metrics(validate(sifting_spark, str(tmp_path))),
        )
        < 10
    )


def test_tables_are_written_with_zstd_compression(spark, tmp_path):
    replace_table(spark.range(3, numPartitions=1), str(tmp_path / "table"))
    [file] = tmp_path.glob("table/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
