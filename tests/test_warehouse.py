"""Tests for batch jobs across runs: incremental loads, full refreshes, repairs, backfills, merges and restarts."""

import logging
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fraudloom.config import RiskConfig, Scoring
from fraudloom.operators.scoring import risk_scores
from fraudloom.operators.validation import is_late
from fraudloom.plans.audit import audit
from fraudloom.plans.backfill import DailyScores
from fraudloom.plans.gold import GOLD_TABLES
from fraudloom.plans.incremental import TABLE_NAMES, DetectorTables
from fraudloom.plans.repair import RepairableScores
from fraudloom.plans.upserts import LabelTable
from fraudloom.plans.warehouse import Warehouse
from fraudloom.queries import warehouse as queries
from fraudloom.scratch import keep
from fraudloom.sources.catalog import NotAQueryError
from fraudloom.sources.inputs import input_path
from fraudloom.sources.tables import TableNotFoundError, read_table
from tests.builders import (
    DAY,
    HOUR,
    START,
    make_payment_burst,
    append_input_file,
    make_input_df,
    payment,
    report,
    transactions,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    records,
    get_file_mtimes,
)
from tests.faults import stopped_while_writing

pytestmark = pytest.mark.usefixtures("stoppable")


def load(tables: DetectorTables, payments: list[dict], **options) -> None:
    tables.load(transactions(tables.spark, payments), **options)


def split_overlapping_batches(df, id_col: str) -> list:
    """Split a DataFrame into two overlapping batches, with the higher IDs first."""
    return [df.filter(F.col(id_col) >= 300), df.filter(F.col(id_col) < 350)]


@pytest.fixture
def built(spark, tmp_path) -> Path:
    """Build a warehouse with one travel alert and custom scoring weights from inputs written to tmp_path."""
    append_input_file(
        tmp_path,
        "raw_transactions",
        [payment("home"), payment("away", 2 * HOUR, longitude=50.0)],
    )
    append_input_file(tmp_path, "user_profiles", [])
    config = RiskConfig(scoring=Scoring(70, 2, 1))
    queries.risk_warehouse_run(
        spark, str(tmp_path), str(tmp_path / "warehouse"), config
    )
    return tmp_path / "warehouse"


def test_rerun_after_interruption_produces_correct_tables(
    spark, awkward_dir, tmp_path, caplog
):
    warehouse = Warehouse(spark, str(tmp_path))
    paths = input_path(awkward_dir, "raw_transactions"), input_path(
        awkward_dir, "user_profiles"
    )
    with stopped_while_writing(tmp_path, "gold/a/risk_scores/batch=1"):
        warehouse.run(*paths)
    with pytest.raises(TableNotFoundError):
        warehouse.gold("risk_scores")

    with caplog.at_level(logging.WARNING):
        result = Warehouse(spark, str(tmp_path)).run(*paths)
    assert "check unique failed on stage_transactions.transaction_id" in caplog.text
    assert_matches_sql(result.summary, "run_summary", awkward_dir)
    assert_matches_sql(result.quality, "quality_report", awkward_dir)
    assert records(result.evaluation) == sorted(records(result.evaluation))
    for name in (
        "stage_transactions",
        "stage_user_profiles",
        *TABLE_NAMES.values(),
        *GOLD_TABLES,
    ):
        assert_matches_sql(spark.table(name), name, awkward_dir)
    for name in GOLD_TABLES:
        assert_same_rows(
            read_table(spark, str(tmp_path / "export" / f"gold_{name}")),
            spark.table(f"gold_{name}"),
        )


def test_late_row_is_not_flagged_until_full_refresh(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    first_batch = [payment("a"), payment("c", 2 * DAY)]
    second_batch = [
        payment("late", HOUR, longitude=50.0),
        payment("d", 49 * HOUR, longitude=50.0),
    ]
    paths = append_input_file(
        tmp_path, "raw_transactions", first_batch
    ), append_input_file(tmp_path, "user_profiles", [])
    warehouse.build(*paths)
    append_input_file(tmp_path, "raw_transactions", second_batch)
    assert collect_by_key(warehouse.build(*paths)["risk_scores"], "risk_score") == {
        "a": 0,
        "late": 0,
        "c": 0,
        "d": 40,
    }
    refreshed_tables = warehouse.build(*paths, full_refresh=True)
    assert collect_by_key(refreshed_tables["risk_scores"], "risk_score") == {
        "a": 0,
        "late": 40,
        "c": 0,
        "d": 40,
    }
    assert collect_by_key(warehouse.detectors.read_findings(), "run_number") == {
        "a": 1,
        "late": 1,
        "c": 1,
        "d": 1,
    }


def test_incremental_run_ingests_only_new_files_and_warns_of_late_rows(
    any_spark, built, tmp_path, caplog, capsys
):
    mtimes_before = get_file_mtimes(built / "deliveries") | get_file_mtimes(
        built / "silver/a/signals"
    )
    new_rows = [
        payment("late", HOUR),
        payment("home", DAY),
        payment("back", 3 * HOUR),
        payment("nobody's", user_id=None),
    ]
    paths = append_input_file(tmp_path, "raw_transactions", new_rows), input_path(
        str(tmp_path), "user_profiles"
    )
    warehouse = Warehouse(any_spark, str(built))
    with caplog.at_level(logging.WARNING):
        assert warehouse.run(*paths).unjudged == 1
    assert "1 late transactions are unjudged" in caplog.text
    assert collect_by_key(warehouse.gold("risk_scores"), "risk_score") == {
        "home": 0,
        "late": 0,
        "away": 40,
        "back": 40,
    }
    assert collect_by_key(warehouse.deliveries().quarantined(), "reason") == {
        "home": "repeat",
        "nobody's": "missing user",
    }
    assert mtimes_before.items() <= get_file_mtimes(built).items()
    warehouse.detectors.read_findings().explain()
    assert "Join" not in capsys.readouterr().out


def test_audit_reconciles_all_input_rows_without_modifying_warehouse(
    spark, built, tmp_path, caplog
):
    new_rows = [
        payment("home"),
        payment("at the mark", 2 * HOUR),
        payment("next", 30 * DAY),
    ]
    append_input_file(
        tmp_path,
        "raw_transactions",
        [*new_rows, payment("untimed", txn_timestamp=None)],
    )
    mtimes_before = get_file_mtimes(built)
    for _ in range(2):
        with caplog.at_level(logging.WARNING):
            monthly_df = audit(
                Warehouse(spark.newSession(), str(built)), str(tmp_path / "export")
            )
        assert records(monthly_df.orderBy("month")) == [
            (None, 1, 1, 0, 0, 0, 0, 0, 0),
            (date(2025, 3, 1), 4, 1, 2, 1, 0, 2, 1, 70),
            (date(2025, 4, 1), 1, 0, 0, 0, 1, 0, 0, 0),
        ]
    assert "would not judge 1 late transactions" in caplog.text
    assert get_file_mtimes(built) == mtimes_before


@pytest.mark.parametrize(("with_history", "flags"), [(True, 3), (False, 0)])
def test_velocity_spike_across_runs_is_detected_only_with_history(
    spark, tmp_path, with_history, flags
):
    tables = DetectorTables(spark, str(tmp_path))
    load(tables, make_payment_burst("b", 6), with_history=with_history)
    load(tables, make_payment_burst("b", 12), with_history=with_history)
    assert tables.read_findings().filter("flag_velocity_spike").count() == flags


def test_empty_repeated_and_interrupted_runs_do_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    tables = DetectorTables(spark, str(tmp_path))
    first_batch = [payment("ancient", -400 * DAY), payment("mark", user_id="other")]
    load(tables, [])
    load(tables, first_batch)
    load(tables, first_batch)
    with stopped_while_writing(tmp_path, "run_log/batch=4"):
        load(tables, [*first_batch, payment("new", DAY)])
    assert collect_by_key(tables.read_findings(), "run_number") == {
        "ancient": 2,
        "mark": 2,
    }
    load(
        DetectorTables(spark, str(tmp_path)),
        [*first_batch, payment("at mark"), payment("new", DAY)],
    )
    stored_rows = records(
        tables.read_findings(), "transaction_id", "run_number", "prev_transaction_id"
    )
    assert sorted(stored_rows) == [
        ("ancient", 2, None),
        ("mark", 2, None),
        ("new", 4, "ancient"),
    ]


def test_next_run_completes_interrupted_full_refresh(spark, tmp_path):
    tables = DetectorTables(spark, str(tmp_path))
    load(tables, [payment("withdrawn", DAY)])
    with stopped_while_writing(tmp_path, "signals/batch=1"):
        load(tables, [payment("a")], full_refresh=True)
    assert records(tables.read_findings(), "transaction_id") == [("withdrawn",)]
    load(tables, [payment("a")])
    assert [records(df, "transaction_id") for df in tables.read().values()] == [
        [("a",)]
    ] * 3


def test_repair_rescores_adjacent_rows_across_long_gaps_and_is_idempotent_on_retry(
    spark, tmp_path
):
    on_time_rows = [
        payment("before", -300 * DAY),
        *(payment(f"after{n}", 300 * DAY) for n in range(3)),
    ]
    late_df = transactions(spark, [payment("late", city="Elsewhere")])
    table = RepairableScores(spark, str(tmp_path))
    table.create(transactions(spark, on_time_rows))
    with stopped_while_writing(tmp_path, "version=0/batch=1"):
        table.merge(late_df)
    table.merge(late_df)
    assert table.merge(late_df).isEmpty()
    assert records(table.change_log.read()) == [
        ("late", "user", "INSERTED", None, 0, 1)
    ]
    assert_same_rows(
        table.scores.read(),
        risk_scores(transactions(spark, on_time_rows).union(late_df)),
    )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    table = DailyScores(spark, str(tmp_path / "scores"))
    day = START.date()
    table.replace(
        risk_scores(
            transactions(
                spark,
                [payment("kept"), payment("moved", DAY), payment("later", 4 * DAY)],
            )
        )
    )
    source_rows = [
        payment("ancient", -400 * DAY, city="Old"),
        payment("moved", 2 * DAY),
        payment("outside", 3 * DAY),
    ]
    for _ in range(2):
        table.backfill(
            transactions(spark, source_rows), day + timedelta(1), day + timedelta(2)
        )
    stored_rows = records(
        DailyScores(spark, table.path).read(),
        "transaction_date",
        "transaction_id",
        "prev_city",
    )
    assert sorted(stored_rows) == [
        (day, "kept", None),
        (day + 2 * DAY, "moved", "Old"),
        (day + 4 * DAY, "later", "Home"),
    ]


def test_unmatched_report_is_applied_when_its_transaction_arrives(spark, tmp_path):
    table = LabelTable(spark, str(tmp_path))
    table.add_transactions(transactions(spark, [payment("early")]))
    table.merge_reports(
        make_input_df(
            spark, "fraud_reports", [report(1, "slow", True), report(2, "never", True)]
        )
    )
    with stopped_while_writing(tmp_path, "unmatched_reports/version=0/batch=1"):
        table.add_transactions(transactions(spark, [payment("slow")]))
    table.add_transactions(transactions(spark, [payment("slow")]))
    assert collect_by_key(table.labels.read(), "report_id") == {
        "early": None,
        "slow": 1,
    }
    assert collect_by_key(table.unmatched.read(), "report_id") == {"never": 2}
