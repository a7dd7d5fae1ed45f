"""Streaming results converge to batch results regardless of micro-batch boundaries, input order and restarts."""

import json
from pathlib import Path

import pytest

from fraudloom.operators.revision import AFFECTED, find_affected_with_history
from fraudloom.operators.validation import with_date
from fraudloom.queries import streams
from fraudloom.scratch import Scratch
from fraudloom.sources.inputs import FILES_PER_BATCH_SETTING, get_input_source
from fraudloom.streaming.feed import FeedIngestStream
from fraudloom.streaming.history import RecentHistory
from fraudloom.streaming.transactions import AlertStream, ValidationStream
from fraudloom.vocabulary import TRAVEL
from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    START,
    make_edge_case_tables,
    append_input_file,
    payment,
    transactions,
)
from tests.compare import assert_matches_sql, collect_by_key, records
from tests.faults import stopped_while_writing
from tests.sessions import compute_cases_concurrently, session_with

# Maps each job to its streaming inputs and the last table it writes.
JOBS = {
    streams.stream_valid_transactions: (["raw_transactions"], "transactions"),
    streams.stream_impossible_travel: (["raw_transactions"], "alerts"),
    streams.stream_velocity_spikes: (["raw_transactions"], "alerts"),
    streams.stream_behavioral_drift: (["raw_transactions"], "alerts"),
    streams.stream_alert_monitor: (["raw_transactions"], "hourly"),
    streams.stream_feed_ingest: (["feed_messages"], "transactions"),
    streams.stream_score_feed: (["feed_messages"], "scores"),
    streams.stream_feed_health: (["feed_messages"], "hourly"),
    streams.stream_dispositions: (["triage_decisions"], "cases"),
    streams.stream_report_matches: (["raw_transactions", "fraud_reports"], "matches"),
}


def run_in_three_batches(spark, job, data_dir: Path):
    """Run a job on out-of-order input split into three micro-batches, interrupting the second mid-write."""
    streaming_inputs, last_table = JOBS[job]
    tables = make_edge_case_tables()
    for table in tables.keys() - streaming_inputs:
        append_input_file(data_dir, table, tables[table])

    def append_batch_and_run(batch_index: int):
        for table in streaming_inputs:
            append_input_file(data_dir, table, tables[table][batch_index::3])
        return job(spark, str(data_dir), str(data_dir / "out"))

    append_batch_and_run(0)
    with stopped_while_writing(data_dir, f"/{last_table}/version=0/batch=1"):
        append_batch_and_run(1)
    return append_batch_and_run(2)


@pytest.fixture(scope="module")
def results(request, spark, stoppable, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    yield from compute_cases_concurrently(
        request, lambda job: run_in_three_batches(spark, job, base_dir / job.__name__)
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_out_of_order_input_and_restart_do_not_change_result(results, awkward_dir, job):
    assert_matches_sql(results(job=job), job.__name__, awkward_dir)


def test_alerts_are_emitted_immediately_and_retracted_when_earlier_duplicate_arrives(
    spark, tmp_path
):
    job = AlertStream(spark, str(tmp_path / "out"), TRAVEL)
    late_payment = payment(
        "late", HOUR, longitude=99.0, ingested_at=START + HOUR + DAY + MICROSECOND
    )
    append_input_file(
        tmp_path,
        "raw_transactions",
        [payment("home"), payment("away", 2 * HOUR, longitude=50.0), late_payment],
    )
    job.run(get_input_source(spark, str(tmp_path), "raw_transactions"))
    assert collect_by_key(job.alerts.read(), "prev_transaction_id") == {"away": "home"}
    assert records(job.late.read(), "transaction_id") == [("late",)]

    earlier_duplicates = [
        payment(txn_id, -HOUR, user_id="somebody else") for txn_id in ("home", "late")
    ]
    append_input_file(
        tmp_path,
        "raw_transactions",
        [*earlier_duplicates, payment("nobody's", user_id=None)],
    )
    job.run(get_input_source(spark, str(tmp_path), "raw_transactions"))
    assert job.alerts.read().isEmpty()
    assert job.late.read().isEmpty()
    assert collect_by_key(job.quarantine.read(), "reason") == {
        "nobody's": "missing user"
    }


def test_stream_starts_on_empty_directory_and_reads_one_file_per_trigger(
    spark, tmp_path
):
    session = session_with(spark, {FILES_PER_BATCH_SETTING: "1"})
    Path(tmp_path, "raw_transactions.parquet").mkdir()
    source = get_input_source(session, str(tmp_path), "raw_transactions")
    job = ValidationStream(session, str(tmp_path / "out"))
    job.run(source)
    assert job.transactions.read().isEmpty()

    for txn_ids in ("ab", "bc"):
        append_input_file(tmp_path, "raw_transactions", map(payment, txn_ids))
    query = job.start(source, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.quarantine.batches() == [0, 1]
    assert collect_by_key(job.transactions.read(), "is_late") == {
        "a": False,
        "b": False,
        "c": False,
    }


def test_stream_rejects_existing_tables_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "transactions").mkdir()
    with pytest.raises(ValueError, match="no checkpoint"):
        ValidationStream(spark, str(tmp_path)).run(
            get_input_source(spark, awkward_dir, "raw_transactions")
        )


def test_malformed_message_is_quarantined_once_with_payload(spark, tmp_path):
    job = FeedIngestStream(spark, str(tmp_path / "out"))
    for _ in range(2):
        append_input_file(
            tmp_path,
            "feed_messages",
            [{"message_id": 1, "received_at": START, "payload": "heartbeat"}] * 2,
        )
        job.run(get_input_source(spark, str(tmp_path), "feed_messages"))
    assert records(job.quarantine.read()) == [
        (1, START, "heartbeat", "not one JSON object")
    ]


def test_feed_scores_match_batch_scores_for_huge_amounts(spark, tmp_path):
    append_input_file(
        tmp_path,
        "raw_transactions",
        [payment(f"stored{n}", -n * DAY, amount=8.0 + n) for n in range(1, 7)],
    )
    for index, amount in enumerate(("20000000000000", "10000000000000000", "12.50")):
        event_time = START + index * HOUR
        payload = {
            "transaction_id": str(index),
            "user_id": "user",
            "timestamp": str(event_time),
            "amount": amount,
        }
        message = {
            "message_id": index,
            "received_at": event_time,
            "payload": json.dumps(payload),
        }
        append_input_file(tmp_path, "feed_messages", [message])
    scores_df = streams.stream_score_feed(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_by_key(scores_df, "risk_tier") == {
        "0": "MEDIUM",
        "1": "MEDIUM",
        "2": "LOW",
    }
    assert_matches_sql(scores_df, "stream_score_feed", tmp_path)


@pytest.mark.parametrize(
    ("neighbours", "history", "affected"),
    [(False, [], []), (True, [10, 375], [11, 376])],
)
def test_changes_a_year_apart_affect_only_nearby_rows(
    any_spark, neighbours, history, affected
):
    changes = [payment(f"change {day}", day * DAY + 12 * HOUR) for day in (10, 375)]
    all_txns_df = transactions(
        any_spark, [*changes, *(payment(str(day), day * DAY) for day in range(400))]
    )
    with Scratch(any_spark) as scratch:
        result_df = find_affected_with_history(
            all_txns_df, transactions(any_spark, changes), MINUTE, neighbours, scratch
        )
        affected_by_id = collect_by_key(result_df, AFFECTED)
    assert affected_by_id == {"change 10": True, "change 375": True} | {
        str(day): day in affected for day in history + affected
    }


def test_table_read_filters_to_changed_users_before_shuffle(spark, tmp_path, capsys):
    table = ValidationStream(spark, str(tmp_path)).transactions
    for user_id in "ab":
        changes_df = table.upsert(
            with_date(transactions(spark, [payment(user_id, user_id=user_id)]))
        )
    table.read(owners=changes_df).explain()
    assert (
        "LeftSemi"
        in capsys.readouterr().out.partition(
            "Exchange hashpartitioning(transaction_id"
        )[2]
    )
    assert records(table.read(owners=changes_df), "user_id") == [("b",)]


def test_old_history_is_pruned_to_latest_transaction_per_user_unless_late_data_needs_it(
    spark, tmp_path
):
    history = RecentHistory(spark, str(tmp_path), reach=DAY, uses_previous=True)
    payments = [payment(f"day {day}", day * DAY) for day in (0, 10, 20, 95)]

    def append_and_get_retained_days(day: int, batch_id: int) -> list[int]:
        payments.append(payment(f"day {day}", day * DAY))
        trimmed_df = history.trim(
            with_date(transactions(spark, payments)),
            transactions(spark, payments[-1:]),
            batch_id,
        )
        return sorted(
            (ts - START).days for (ts,) in records(trimmed_df, "transaction_timestamp")
        )

    assert append_and_get_retained_days(100, batch_id=0) == [20, 95, 100]
    assert append_and_get_retained_days(101, batch_id=1) == [20, 95, 100, 101]
    assert append_and_get_retained_days(200, batch_id=2) == [101, 200]
    assert append_and_get_retained_days(150, batch_id=3) == [101, 150, 200]
    assert append_and_get_retained_days(201, batch_id=4) == [150, 200, 201]
    assert append_and_get_retained_days(5, batch_id=5) == [
        0,
        5,
        10,
        20,
        95,
        100,
        101,
        150,
        200,
        201,
    ]
    assert append_and_get_retained_days(300, batch_id=6) == [201, 300]


def test_input_in_arrival_order_matches_batch_result_with_large_input_plans(
    skewed_spark, tmp_path
):
    rows = sorted(
        make_edge_case_tables()["raw_transactions"], key=lambda row: row["ingested_at"]
    )
    for start, end in [(0, 700), (700, 1100), (1100, len(rows))]:
        append_input_file(tmp_path, "raw_transactions", rows[start:end])
        hourly_df = streams.stream_alert_monitor(
            skewed_spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_matches_sql(hourly_df, "stream_alert_monitor", tmp_path)
