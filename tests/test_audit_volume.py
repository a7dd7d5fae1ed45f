"""Test that the audit shuffles only the columns it needs for its counts."""

from fraudloom.plans.audit import audit
from fraudloom.plans.warehouse import Warehouse
from fraudloom.sources.inputs import input_path
from tests.builders import DAY, make_payment_burst, append_input_file
from tests.compare import records
from tests.shuffles import count_shuffled_rows


def test_timestamps_and_tiers_are_evaluated_before_join(
    spark, sifting_spark, awkward_dir, tmp_path, request
):
    append_input_file(tmp_path, "raw_transactions", make_payment_burst("a", 200))
    paths = input_path(str(tmp_path), "raw_transactions"), input_path(
        awkward_dir, "user_profiles"
    )
    Warehouse(spark, str(tmp_path / "out")).build(*paths)
    append_input_file(
        tmp_path,
        "raw_transactions",
        [
            *make_payment_burst("a", 1),
            *make_payment_burst("late", 2),
            *make_payment_burst("new", 3, DAY),
        ],
    )
    writes = request.getfixturevalue("writes")
    audit_df = audit(
        Warehouse(sifting_spark, str(tmp_path / "out")), str(tmp_path / "export")
    )
    assert records(audit_df, "staged", "rejected", "scored", "late", "waiting") == [
        (206, 1, 200, 2, 3)
    ]
    assert all(
        count_shuffled_rows(column, writes[-1].shuffles) < 10
        for column in ("transaction_timestamp", "risk_tier")
    )
