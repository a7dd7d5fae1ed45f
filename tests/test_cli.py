"""Test the CLI and config file loading."""

import pyarrow.parquet as pq
import pytest

from fraudloom import cli
from fraudloom.config import DriftRule, RiskConfig, Scoring, TravelRule


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command in the test Spark session and reads its saved output."""

    def run(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(cli, "build_session", lambda: spark)
            cli.main([*map(str, args), "--save", str(output_path)])
        return pq.read_table(output_path)

    return run


def test_config_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "risk.toml").write_text(
        "[travel]\nmax_mph = 600\n[scoring]\ntier_high = 30\n"
    )
    assert RiskConfig.from_toml(tmp_path / "risk.toml") == RiskConfig(
        TravelRule(600), scoring=Scoring(tier_high=30)
    )


def test_rejects_invalid_config(tmp_path):
    (tmp_path / "risk.toml").write_text("[trave]\nmax_mph = 600\n")
    with pytest.raises(ValueError, match="unknown sections"):
        RiskConfig.from_toml(tmp_path / "risk.toml")
    with pytest.raises(ValueError, match="gap"):
        DriftRule(gap_seconds=0)
