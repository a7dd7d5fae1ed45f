"""Domain constants: fraud archetypes, risk tiers and review dispositions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Archetype:
    """A fraud type with its own detector. ``label`` is its value in the ``fraud_type`` column."""

    label: str
    short_name: str

    @property
    def name(self) -> str:
        return self.label.upper()

    @property
    def title(self) -> str:
        return self.label.replace("_", " ").title()

    @property
    def flag(self) -> str:
        return f"flag_{self.label}"

    @property
    def count_column(self) -> str:
        return f"{self.label}_count"


TRAVEL = Archetype("impossible_travel", "travel")
VELOCITY = Archetype("velocity_spike", "velocity")
DRIFT = Archetype("behavioral_drift", "drift")
ARCHETYPES = (TRAVEL, VELOCITY, DRIFT)
FLAGS = tuple(archetype.flag for archetype in ARCHETYPES)

# Label of the evaluation row for all detectors combined.
OVERALL = "OVERALL"

# Report filter value that matches all rows.
ALL = "ALL"

# Risk tiers, most severe first.
TIERS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
CRITICAL, HIGH, MEDIUM, LOW = TIERS

# Review dispositions that an analyst can assign to a transaction.
DISPOSITIONS = (
    "NEW",
    "INVESTIGATING",
    "CONFIRMED_FRAUD",
    "FALSE_POSITIVE",
    "ESCALATED",
)
NEW, INVESTIGATING, CONFIRMED_FRAUD, FALSE_POSITIVE, ESCALATED = DISPOSITIONS
