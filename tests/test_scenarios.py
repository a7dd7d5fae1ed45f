"""Tests that injected fraud stays within bounds, is deterministic per seed, and is scored like any other transaction."""

import math
from datetime import datetime

import pandas as pd
import pytest

from fraudloom import schemas
from fraudloom.operators import scenarios
from fraudloom.operators.scenarios import Campaign
from fraudloom.queries import backtests
from fraudloom.sources.inputs import read_input
from fraudloom.sources.tables import read_table
from fraudloom.vocabulary import FLAGS
from tests.builders import MINUTE, SECOND, append_input_file
from tests.compare import assert_matches_sql, assert_same_rows, expected_table


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def tables(data_dir) -> dict[str, pd.DataFrame]:
    names = ("user_profiles", "places", "place_pairs")
    return {
        name: pd.read_parquet(f"{data_dir}/{name}.parquet").drop_duplicates()
        for name in names
    }


def labeled_rows(scenario_df, fraud_type: str) -> pd.DataFrame:
    """Check the invariants shared by all scenarios and return the rows sorted by timestamp."""
    rows = scenario_df.toArrow().to_pandas().sort_values("transaction_timestamp")
    assert tuple(rows.columns) == schemas.TRANSACTION_COLUMNS
    assert rows.transaction_id.is_unique
    assert rows.is_fraud.all()
    assert set(rows.fraud_type) == {fraud_type}
    assert set(rows.transaction_timestamp.dt.year) == {2025}
    assert set(rows.transaction_timestamp.dt.microsecond) == {0}
    assert rows.amount.equals(rows.amount.round(2))
    return rows


def join_places(rows: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    joined = rows.merge(
        places, how="left", on=["city", "country"], suffixes=("", "_of_place")
    )
    for column in schemas.COORDINATE_COLUMNS:
        assert ((joined[column] - joined[f"{column}_of_place"]).abs() <= 0.01).all()
    return joined


def test_travel_pairs(spark, data_dir, tables):
    rows = join_places(
        labeled_rows(backtests.inject_travel(spark, data_dir), "impossible_travel"),
        tables["places"],
    )
    user_count = len(tables["user_profiles"])
    trips = rows.groupby("user_id")
    assert abs(len(trips) - user_count / 2) <= 2 * math.sqrt(user_count)
    known_pairs = set(
        zip(tables["place_pairs"].from_place_id, tables["place_pairs"].to_place_id)
    )
    assert set(trips.place_id.agg(tuple)) == known_pairs
    assert set(trips.transaction_timestamp.diff().dropna() / MINUTE) == set(
        range(2, 11)
    )
    assert rows.amount.between(10, 2000).all()


def test_card_testing_bursts(spark, data_dir, tables):
    rows = join_places(
        labeled_rows(backtests.inject_velocity(spark, data_dir), "velocity_spike"),
        tables["places"],
    )
    user_count = len(tables["user_profiles"])
    bursts = rows.groupby("user_id")
    assert abs(len(bursts) - user_count / 10) <= 1.5 * math.sqrt(user_count)
    assert set(bursts.size()) == set(range(10, 21))
    assert set(bursts.place_id.nunique()) == {1}
    assert (
        bursts.transaction_timestamp.max() - bursts.transaction_timestamp.min()
    ).max() <= 55 * SECOND
    assert rows.amount.between(0.01, 2).all()
    assert set(rows.merchant_category) == {"Online Shopping"}


def test_overspending(spark, data_dir, tables):
    eligible_users = tables["user_profiles"].dropna(
        subset=["avg_amount", "std_amount", "home_lat", "home_lon"]
    )
    rows = labeled_rows(backtests.inject_drift(spark, data_dir), "behavioral_drift")
    rows = rows.merge(eligible_users, how="left", on="user_id", validate="one_to_one")
    assert abs(len(rows) - 0.6 * len(eligible_users)) <= 2 * math.sqrt(
        len(eligible_users)
    )
    min_amount, max_amount = (
        (rows.avg_amount + z_score * rows.std_amount).clip(lower=500)
        for z_score in (3.5, 8)
    )
    assert rows.amount.between(min_amount - 0.005, max_amount + 0.005).all()
    assert ((rows.latitude - rows.home_lat).abs() <= 0.3).all()
    assert ((rows.longitude - rows.home_lon).abs() <= 0.3).all()
    assert rows.city.equals(rows.home_city)
    assert set(rows.merchant_category) == set(scenarios.OVERSPENDING_CATEGORIES)


def test_sampling_depends_on_campaign_not_row_order(spark, awkward_dir):
    input_dfs = [
        read_input(spark, awkward_dir, name)
        for name in ("user_profiles", "places", "place_pairs")
    ]
    campaign = Campaign(datetime(2030, 5, 1), datetime(2030, 5, 1, 1), seed=1)
    rows = scenarios.inject_all(*input_dfs, campaign).toArrow()
    assert all(
        campaign.start <= timestamp < campaign.end
        for timestamp in rows["transaction_timestamp"].to_pylist()
    )
    assert_same_rows(
        scenarios.inject_all(*(df.repartition(3) for df in input_dfs), campaign), rows
    )
    reseeded_rows = scenarios.inject_all(
        *input_dfs, Campaign(campaign.start, campaign.end, seed=2)
    ).toArrow()
    assert sorted(reseeded_rows["amount"].to_pylist()) != sorted(
        rows["amount"].to_pylist()
    )


def test_at_least_one_user_is_sampled(spark, data_dir):
    assert backtests.inject_drift(spark, data_dir, share=1e-9).count() == 1


def test_backtest_scores_injected_rows_like_real_transactions(
    spark, awkward_dir, tmp_path
):
    backtest_df = backtests.scenario_backtest(spark, awkward_dir, str(tmp_path / "out"))
    combined = backtests.add_scenarios(spark, awkward_dir).toArrow().to_pylist()
    injected = [row for row in combined if row["is_injected"]]
    assert (
        len(combined) - len(injected)
        == expected_table("valid_transactions", awkward_dir).num_rows
    )

    raw_rows = [
        row
        | dict.fromkeys(["txn_timestamp", "ingested_at"], row["transaction_timestamp"])
        for row in combined
    ]
    append_input_file(tmp_path, "raw_transactions", raw_rows)
    expected = {
        row["transaction_id"]: row
        for row in expected_table("risk_scores", tmp_path).to_pylist()
    }
    result_columns = (*schemas.PAYMENT_COLUMNS, *FLAGS, "risk_score", "detected_fraud")
    assert {tuple(row) for row in backtest_df.select(*result_columns).collect()} == {
        tuple(expected[row["transaction_id"]][name] for name in result_columns)
        for row in injected
    }
    assert_matches_sql(
        read_table(spark, str(tmp_path / "out" / "backtest_evaluation")),
        "model_evaluation",
        tmp_path,
    )
