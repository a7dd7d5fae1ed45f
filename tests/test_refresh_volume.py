"""Tests that a refresh writes and shuffles little data beyond the recomputed detector results."""

from collections import Counter

from fraudloom.plans.incremental import DetectorTables, refresh_and_compare
from fraudloom.queries import derived
from tests.builders import make_payment_burst, append_input_file
from tests.compare import collect_by_key
from tests.shuffles import count_shuffled_rows, collect_shuffle_metrics


def test_comparison_shuffles_only_changed_detector_results(sifting_spark, tmp_path):
    append_input_file(
        tmp_path,
        "raw_transactions",
        [*make_payment_burst("a", 200), *make_payment_burst("b", 30, user_id="other")],
    )
    valid_df = derived.valid(sifting_spark, str(tmp_path))
    tables = DetectorTables(sifting_spark, str(tmp_path / "out"))
    tables.load(valid_df.filter("transaction_id NOT BETWEEN 'b00' AND 'b19'"))
    refreshed_df = refresh_and_compare(tables, valid_df)
    assert Counter(collect_by_key(refreshed_df, "refresh_effect").values()) == {
        "ADDED": 20,
        "FLAGS_CHANGED": 9,
        "FLAGS_SAME": 201,
    }
    assert count_shuffled_rows("z_score", collect_shuffle_metrics(refreshed_df)) < 40
