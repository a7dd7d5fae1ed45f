"""Tests that scoring shuffles each raw transaction only once."""

from fraudloom.operators.skew import MIN_HOT_ROWS_SETTING
from fraudloom.queries import derived
from tests.builders import make_payment_burst, append_input_file
from tests.compare import assert_matches_sql
from tests.sessions import session_with
from tests.shuffles import PREFILTER_SETTINGS, collect_shuffle_metrics


def test_only_window_stage_shuffles_all_transactions_under_skew(spark, tmp_path):
    append_input_file(
        tmp_path,
        "raw_transactions",
        [
            *make_payment_burst("hot", 300),
            *make_payment_burst("hot", 2),
            *make_payment_burst("cold", 2, user_id="other"),
        ],
    )
    scores = derived.scores(
        session_with(spark, PREFILTER_SETTINGS | {MIN_HOT_ROWS_SETTING: "8"}),
        str(tmp_path),
    )
    [shuffle_schema] = [
        shuffle.types
        for shuffle in collect_shuffle_metrics(scores)
        if "transaction_id" in shuffle.types and shuffle.rows > 10
    ]
    assert "_segment" in shuffle_schema and shuffle_schema["_hash"] == "int"
    assert_matches_sql(scores, "risk_scores", tmp_path)
