"""Test that detector signals stored in the same table are combined with a single join."""

from fraudloom.operators import detectors, scoring
from fraudloom.queries import derived
from fraudloom.scratch import keep
from fraudloom.vocabulary import ARCHETYPES
from tests.compare import assert_matches_sql


def test_shared_detector_table_is_joined_once(spark, awkward_dir, capsys):
    valid_df = keep(derived.valid(spark, awkward_dir))
    scores_df = scoring.combine_signals(
        valid_df, dict.fromkeys(ARCHETYPES, keep(detectors.detect_all(valid_df)))
    )
    scores_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert_matches_sql(scores_df, "risk_scores", awkward_dir)
