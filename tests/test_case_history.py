"""Test case review state periods and state transitions."""

from random import Random

import pytest

from fraudloom.operators import case_history, triage
from fraudloom.queries import casework
from fraudloom.vocabulary import (
    CONFIRMED_FRAUD,
    DISPOSITIONS,
    ESCALATED,
    FALSE_POSITIVE,
    INVESTIGATING,
)
from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    START,
    decision,
    append_input_file,
    make_input_df,
)
from tests.compare import assert_matches_sql, collect_by_key, records

DECISION_LOG = [
    decision(1, "reopened", INVESTIGATING, HOUR),
    decision(2, "reopened", INVESTIGATING, 2 * HOUR),
    decision(3, "reopened", "unknown", 3 * HOUR),
    decision(4, "reopened", ESCALATED, DAY),
    decision(5, "reopened", CONFIRMED_FRAUD, DAY),
    *[decision(6, "reopened", FALSE_POSITIVE, 4 * HOUR)] * 2,
    decision(7, "plain", INVESTIGATING, 2 * HOUR),
    decision(8, "plain", FALSE_POSITIVE, 3 * HOUR),
    decision(9, "ignored", None),
]


@pytest.fixture(scope="module")
def periods(spark):
    return case_history.build_state_periods(
        make_input_df(spark, "triage_decisions", DECISION_LOG)
    )


def test_periods_start_only_on_state_change_and_order_late_decisions_by_event_time(
    periods,
):
    reopened_df = periods.filter("transaction_id = 'reopened'").orderBy(
        "valid_from", "decision_id"
    )
    assert records(
        reopened_df, "decision_id", "disposition", "valid_to", "previous_disposition"
    ) == [
        (1, INVESTIGATING, START + 4 * HOUR, None),
        (6, FALSE_POSITIVE, START + DAY, INVESTIGATING),
        (4, ESCALATED, START + DAY, FALSE_POSITIVE),
        (5, CONFIRMED_FRAUD, None, ESCALATED),
    ]


@pytest.mark.parametrize(
    "after", [0 * HOUR, HOUR, 4 * HOUR - MICROSECOND, 4 * HOUR, DAY]
)
def test_as_of_states_match_latest_decisions_at_cutoff(spark, periods, after):
    as_of_df = make_input_df(
        spark,
        "triage_decisions",
        [row for row in DECISION_LOG if row["decided_at"] <= START + after],
    )
    expected = collect_by_key(triage.get_latest_decisions(as_of_df), "disposition")
    assert (
        collect_by_key(
            case_history.get_states_as_of(periods, START + after), "disposition"
        )
        == expected
    )


def test_summary_counts_transitions_and_flags_overturned_verdicts(periods):
    assert sorted(records(case_history.summarise_transitions(periods))) == [
        (ESCALATED, CONFIRMED_FRAUD, 1, 1, 0.0, False),
        (FALSE_POSITIVE, ESCALATED, 1, 1, 20.0, True),
        (INVESTIGATING, FALSE_POSITIVE, 2, 2, 2.0, False),
    ]


def test_skewed_case_is_split_across_tasks(skewed_spark, tmp_path, capsys):
    rng = Random(0)
    ids = ["busy"] * 5 + ["a", "b", "c"]
    decisions = [
        decision(
            decision_id,
            rng.choice(ids),
            rng.choice(DISPOSITIONS[:3]),
            rng.randrange(200) * MICROSECOND,
        )
        for decision_id in range(900)
    ]
    append_input_file(tmp_path, "triage_decisions", decisions)
    history_df = casework.case_history(skewed_spark, str(tmp_path))
    history_df.explain()
    assert "_segment" in capsys.readouterr().out
    assert_matches_sql(history_df, "case_history", tmp_path)
