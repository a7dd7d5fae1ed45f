"""Tests for incremental updates of gold tables and exports, and for partially built warehouses."""

import os
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fraudloom import schemas
from fraudloom.config import RiskConfig, Scoring, TravelRule
from fraudloom.operators.profiles import user_risk_profiles
from fraudloom.operators.scoring import combine_signals
from fraudloom.plans.documentation import TABLE_DOCS, write_catalog
from fraudloom.plans.gold import (
    ALERTS,
    CALIBRATION,
    SCORE_TABLE_BUILDERS,
    GOLD_TABLES,
    SCORES,
    USERS,
)
from fraudloom.plans.incremental import ChangedRulesError
from fraudloom.plans.warehouse import Warehouse
from fraudloom.queries import derived, detection
from fraudloom.queries import warehouse as queries
from fraudloom.sources.catalog import publish, run_read_only
from fraudloom.sources.inputs import input_path, read_input
from fraudloom.sources.tables import TableNotFoundError, read_table
from tests.builders import (
    DAY,
    HOUR,
    arrow_table,
    make_edge_case_tables,
    append_input_file,
    payment,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    records,
    get_file_mtimes,
)
from tests.faults import stopped_while_writing
from tests.sessions import compute_cases_concurrently

pytestmark = pytest.mark.usefixtures("stoppable")

FIRST_BATCH = [
    payment("home"),
    payment("home"),
    payment("away", 2 * HOUR, longitude=50.0),
    payment("bad", user_id=None),
]
SECOND_BATCH = [
    payment("back", 3 * HOUR),
    payment("late", HOUR, is_fraud=True, fraud_type="velocity_spike"),
]

# The second run can fail during the gold writes, just before their commit, or while appending to or overwriting an export.
FAILURE_POINTS = [
    "risk_scores/batch=2",
    "gold/versions/batch=2",
    "export/gold_risk_scores",
    "export/gold_model_evaluation",
]


def update(spark, base_dir: Path, *payments: dict, config: RiskConfig = RiskConfig()):
    if payments:
        append_input_file(base_dir, "raw_transactions", payments)
    if not (base_dir / "user_profiles.parquet").exists():
        append_input_file(base_dir, "user_profiles", [])
    paths = (
        input_path(str(base_dir), table)
        for table in ("raw_transactions", "user_profiles")
    )
    return Warehouse(spark, str(base_dir / "warehouse")).update(*paths, config).first()


def read_export(spark, base_dir: Path, name: str):
    return read_table(spark, str(base_dir / "warehouse/export" / f"gold_{name}"))


def get_data_file_mtimes(base_dir: Path) -> dict[Path, int]:
    """Return modification times of the stored and exported Parquet files for scores and alerts."""
    mtimes = get_file_mtimes(base_dir / "warehouse").items()
    return {
        file: mtime
        for file, mtime in mtimes
        if re.search(rf"({SCORES}|{ALERTS})/.*\.parquet$", str(file))
    }


def test_incremental_runs_are_append_only_and_match_full_rebuild(spark, tmp_path):
    tables = make_edge_case_tables()
    rows = sorted(tables["raw_transactions"], key=lambda row: row["ingested_at"])
    first_run = update(spark, tmp_path, *rows[:700])
    mtimes_before = get_data_file_mtimes(tmp_path)
    append_input_file(tmp_path, "user_profiles", tables["user_profiles"])
    second_run = update(spark, tmp_path, *rows[700:])
    new_files = [
        str(file)
        for file in get_data_file_mtimes(tmp_path).keys() - mtimes_before
        if SCORES in str(file)
    ]
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    assert (
        len(duckdb.read_parquet(new_files, hive_partitioning=False))
        == 2 * second_run.added
    )
    assert (
        second_run.skipped > 0
        and first_run.added + second_run.added + second_run.quarantined == len(rows)
    )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    scores = warehouse.gold(SCORES)
    rebuilt = {name: build(scores) for name, build in SCORE_TABLE_BUILDERS.items()}
    rebuilt[SCORES] = combine_signals(
        derived.valid(spark, str(tmp_path)), warehouse.detectors.read()
    )
    rebuilt[USERS] = user_risk_profiles(
        scores, read_input(spark, str(tmp_path), "user_profiles")
    )
    for name in GOLD_TABLES:
        assert_same_rows(warehouse.gold(name), rebuilt[name])
        assert_same_rows(read_export(spark, tmp_path, name), warehouse.gold(name))


def test_reprocessing_is_idempotent_and_new_weights_rescore_all_rows(spark, tmp_path):
    first_run = update(spark, tmp_path, *FIRST_BATCH)
    assert (
        first_run.total_transactions,
        first_run.added,
        first_run.total_risk_score,
        first_run.quarantined,
    ) == (2, 2, 40, 2)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert update(spark, tmp_path).asDict() == first_run.asDict() | {"added": 0}
    assert get_data_file_mtimes(tmp_path) == mtimes_before

    file = tmp_path / "raw_transactions.parquet/part-0.parquet"
    os.utime(file, (1e9, 1e9))
    assert update(spark, tmp_path).asDict() == first_run.asDict() | {"added": 0}
    pq.write_table(
        arrow_table("raw_transactions", [*FIRST_BATCH, *SECOND_BATCH, payment("home")]),
        file,
    )
    rescore_run = update(spark, tmp_path, config=RiskConfig(scoring=Scoring(7, 2, 1)))
    assert (
        rescore_run.added,
        rescore_run.skipped,
        rescore_run.quarantined,
        rescore_run.users_at_risk,
    ) == (2, 1, 3, 0)
    assert collect_by_key(read_export(spark, tmp_path, ALERTS), "risk_score") == {
        "away": 7,
        "back": 7,
    }


def test_changed_detector_rules_raise_without_writing_until_full_refresh(
    spark, tmp_path
):
    lenient_config = RiskConfig(travel=TravelRule(max_mph=2000))
    update(spark, tmp_path, *FIRST_BATCH)
    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    for new_payments in ([], [payment("back", 4 * HOUR)]):
        with pytest.raises(ChangedRulesError, match="travel.max_mph was 500"):
            update(spark, tmp_path, *new_payments, config=lenient_config)
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before
    queries.risk_warehouse_run(
        spark,
        str(tmp_path),
        str(tmp_path / "warehouse"),
        lenient_config,
        full_refresh=True,
    )
    refreshed = update(spark, tmp_path, config=lenient_config)
    assert (refreshed.total_transactions, refreshed.alerts) == (3, 0)


@pytest.fixture(scope="module")
def resumed(request, spark, stoppable, tmp_path_factory):
    root = tmp_path_factory.mktemp("stopped")

    def interrupt_and_resume(stop: str):
        base_dir = root / str(FAILURE_POINTS.index(stop))
        update(spark, base_dir, *FIRST_BATCH)
        with stopped_while_writing(base_dir, stop):
            update(spark, base_dir, *SECOND_BATCH)
        counts_after_failure = [
            Warehouse(spark, str(base_dir / "warehouse")).gold(name).count()
            for name in (SCORES, ALERTS)
        ]
        update(spark, base_dir, payment("next day", DAY))
        return base_dir, counts_after_failure

    yield from compute_cases_concurrently(request, interrupt_and_resume)


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_update_does_not_lose_or_duplicate_rows(spark, resumed, stop):
    base_dir, counts_after_failure = resumed(stop=stop)
    assert counts_after_failure == ([4, 2] if stop.startswith("export") else [2, 1])
    expected = {"home": 0, "late": 0, "away": 40, "back": 40, "next day": 0}
    assert (
        collect_by_key(
            Warehouse(spark, str(base_dir / "warehouse")).gold(SCORES), "risk_score"
        )
        == expected
    )
    assert (
        collect_by_key(read_export(spark, base_dir, SCORES), "risk_score") == expected
    )
    assert collect_by_key(read_export(spark, base_dir, ALERTS), "risk_score") == {
        "away": 40,
        "back": 40,
    }
    assert records(
        read_export(spark, base_dir, USERS), "total_transactions", "avg_risk_score"
    ) == [(5, 16.0)]
    assert read_export(spark, base_dir, CALIBRATION).filter("fn > 0").isEmpty()


@pytest.fixture(scope="module")
def only_scores(spark, awkward_dir, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("partial") / "warehouse"
    queries.risk_scores(spark, awkward_dir, str(warehouse_dir))
    return warehouse_dir


def test_sql_quality_checks_and_export_need_only_scores_and_modify_no_tables(
    spark, awkward_dir, only_scores
):
    mtimes_before = get_file_mtimes(only_scores / "gold")
    args = (spark.newSession(), awkward_dir, str(only_scores))
    for query in (
        queries.adhoc_sql,
        queries.quality_report,
        queries.quality_failures,
        queries.export_gold,
    ):
        assert_matches_sql(query(*args), query.__name__, awkward_dir)
    for name in GOLD_TABLES:
        assert_matches_sql(
            read_export(spark, only_scores.parent, name), name, awkward_dir
        )
    assert get_file_mtimes(only_scores / "gold") == mtimes_before
    assert not (only_scores / "silver").exists()


def test_missing_tables_derive_from_stored_scores_and_thresholds_not_input(
    spark, tmp_path
):
    append_input_file(tmp_path, "raw_transactions", FIRST_BATCH)
    args = spark.newSession(), str(tmp_path), str(tmp_path / "warehouse")
    queries.risk_scores(*args, RiskConfig(scoring=Scoring(7, 2, 1, 7, 2, 1)))
    append_input_file(tmp_path, "raw_transactions", SECOND_BATCH)
    assert records(
        queries.adhoc_sql(*args, "SELECT risk_score FROM gold_fraud_attribution")
    ) == [(7,)]
    with pytest.raises(TableNotFoundError, match=USERS):
        queries.export_gold(*args)
    append_input_file(tmp_path, "user_profiles", [])
    statement = "SELECT total_transactions, user_risk_tier FROM user_risk_profiles"
    assert records(queries.adhoc_sql(*args, statement)) == [(2, "CRITICAL")]
    detection.detect_velocity_spikes(*args)
    assert records(
        queries.adhoc_sql(
            *args, "SELECT count(amount_avg_60s) FROM silver_velocity_spikes"
        )
    ) == [(4,)]


def test_partial_warehouse_catalog_lists_and_publishes_only_existing_tables(
    spark, only_scores, tmp_path
):
    session = spark.newSession()
    mtimes_before = get_file_mtimes(only_scores)
    assert write_catalog(Warehouse(session, str(tmp_path / "nothing"))).isEmpty()
    publish(session.range(1), ALERTS)
    warehouse = Warehouse(session, str(only_scores))
    catalog_df = write_catalog(warehouse, str(tmp_path / "catalog"))
    scores = warehouse.gold(SCORES)
    table = scores.toArrow()
    expected = [
        (SCORES, name, dtype, len(table), table[name].null_count)
        for name, dtype in scores.dtypes
    ]
    assert (
        records(
            catalog_df,
            "table_name",
            "column_name",
            "data_type",
            "row_count",
            "null_count",
        )
        == expected
    )
    assert records(run_read_only(session, "SELECT count(*) FROM gold_risk_scores")) == [
        (len(table),)
    ]
    with pytest.raises(AnalysisException, match=ALERTS):
        run_read_only(session, f"SELECT * FROM {ALERTS}")
    assert get_file_mtimes(only_scores) == mtimes_before


def test_catalog_includes_lineage_and_empty_tables_and_tolerates_missing_input(
    spark, tmp_path
):
    update(spark, tmp_path, payment("home"))
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    tables = {row.table_name: row for row in write_catalog(warehouse).collect()}
    assert tables.keys() == TABLE_DOCS.keys()
    assert (tables[ALERTS].row_count, tables[ALERTS].position) == (
        0,
        len(schemas.FRAUD_ATTRIBUTION_COLUMNS),
    )
    assert tables[USERS].built_from == [SCORES, "stage_user_profiles"]
    assert {"raw_transactions", "user_profiles", "detect_velocity_spikes"} < set(
        tables[USERS].upstream
    )
    assert (
        tables[SCORES].stored_bytes > 0
        and tables["stage_transactions"].stored_bytes is None
    )
    (tmp_path / "raw_transactions.parquet").rename(tmp_path / "archived")
    assert warehouse.publish().keys() == TABLE_DOCS.keys() - {"stage_transactions"}
