"""Tests that incremental ingestion detects already stored IDs without shuffling the other IDs."""

from fraudloom.plans.incremental import FIRST_RUN
from fraudloom.plans.intake import RawTransactionTable
from fraudloom.sources.inputs import get_input_source
from tests.builders import make_payment_burst, append_input_file
from tests.compare import collect_by_key
from tests.shuffles import count_shuffled_rows


def test_only_duplicate_ids_are_shuffled(sifting_spark, tmp_path, writes):
    for run_number, rows in enumerate(
        [
            make_payment_burst("a", 200),
            [*make_payment_burst("a", 2), *make_payment_burst("b", 200)],
        ],
        1,
    ):
        append_input_file(tmp_path, "raw_transactions", rows)
        raw_table = RawTransactionTable(
            sifting_spark, str(tmp_path / "out"), FIRST_RUN._replace(number=run_number)
        )
        assert (
            raw_table.take_in(
                get_input_source(sifting_spark, str(tmp_path), "raw_transactions")
            ).count()
            == 200
        )
    assert collect_by_key(raw_table.quarantined(), "reason") == {
        "a00": "repeat",
        "a01": "repeat",
    }
    assert (
        sum(count_shuffled_rows("transaction_id", write.shuffles) for write in writes)
        < 20
    )
