"""Configuration for the three detectors and the risk score."""

from __future__ import annotations

import tomllib
from dataclasses import asdict, dataclass
from datetime import timedelta
from pathlib import Path

# Records that arrive more than this long after their event time are too late for real-time scoring.
ALLOWED_LATENESS = timedelta(hours=24)


@dataclass(frozen=True)
class TravelRule:
    """Flags a transaction whose implied travel speed from the previous one exceeds ``max_mph``."""

    max_mph: float = 500.0

    def __post_init__(self) -> None:
        if self.max_mph <= 0:
            raise ValueError("max_mph must be positive")


@dataclass(frozen=True)
class VelocityRule:
    """Flags a transaction whose trailing window of ``window_seconds`` has at least ``min_count`` transactions."""

    window_seconds: float = 60
    min_count: int = 10

    def __post_init__(self) -> None:
        if self.window_seconds < 0 or self.min_count < 1:
            raise ValueError(
                "window_seconds must not be negative and min_count must be at least 1"
            )

    @property
    def window(self) -> timedelta:
        return timedelta(seconds=self.window_seconds)


@dataclass(frozen=True)
class DriftRule:
    """Flags an amount more than ``max_z`` standard deviations from the user's baseline.

    The baseline window runs from ``baseline_days`` to ``gap_seconds`` before the transaction and must contain at least
    ``min_history`` transactions.
    """

    baseline_days: float = 30
    gap_seconds: float = 1
    min_history: int = 5
    max_z: float = 3.0

    def __post_init__(self) -> None:
        if not timedelta(0) < self.gap <= self.baseline:
            raise ValueError("the gap must be positive and no longer than the baseline")
        if self.max_z <= 0:
            raise ValueError("max_z must be positive")

    @property
    def baseline(self) -> timedelta:
        return timedelta(days=self.baseline_days)

    @property
    def gap(self) -> timedelta:
        return timedelta(seconds=self.gap_seconds)


@dataclass(frozen=True)
class Scoring:
    """Points per flag and the minimum points for each risk tier."""

    weight_impossible_travel: int = 40
    weight_velocity_spike: int = 35
    weight_behavioral_drift: int = 25
    tier_critical: int = 60
    tier_high: int = 35
    tier_medium: int = 25

    @property
    def weights(self) -> tuple[int, int, int]:
        return (
            self.weight_impossible_travel,
            self.weight_velocity_spike,
            self.weight_behavioral_drift,
        )

    @property
    def cutoffs(self) -> tuple[int, int, int]:
        return self.tier_critical, self.tier_high, self.tier_medium


@dataclass(frozen=True)
class RiskConfig:
    """Settings that determine a transaction's flags, score and tier."""

    travel: TravelRule = TravelRule()
    velocity: VelocityRule = VelocityRule()
    drift: DriftRule = DriftRule()
    scoring: Scoring = Scoring()

    @property
    def reach(self) -> timedelta:
        """The longest lookback of any detector window."""
        return max(self.velocity.window, self.drift.baseline)

    @property
    def rules(self) -> dict[str, float]:
        """The detector settings, excluding scoring, flattened to dotted keys such as ``travel.max_mph``."""
        sections = {
            section: values
            for section, values in asdict(self).items()
            if section != "scoring"
        }
        return {
            f"{section}.{name}": value
            for section, values in sections.items()
            for name, value in values.items()
        }

    @classmethod
    def from_toml(cls, path: str | Path) -> RiskConfig:
        """Load a TOML file with one section per field. Omitted settings keep their defaults."""
        section_types = {
            "travel": TravelRule,
            "velocity": VelocityRule,
            "drift": DriftRule,
            "scoring": Scoring,
        }
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown := sorted(sections.keys() - section_types.keys()):
            raise ValueError(f"unknown sections in {path}: {', '.join(unknown)}")
        return cls(
            **{name: section_types[name](**values) for name, values in sections.items()}
        )


DEFAULTS = RiskConfig()
