"""Synthetic labeled fraud generated from real user profiles, for backtesting detection on unlabeled data."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.functions.clock import (
    MICROS_PER_SECOND,
    from_micros,
    timestamp_ntz_literal,
    to_micros,
)
from fraudloom.functions.draws import KeyedRandom
from fraudloom.functions.exact import CENTS_PER_UNIT
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.skew import running_totals
from fraudloom.vocabulary import DRIFT, TRAVEL, VELOCITY, Archetype

# Merchant categories used for simulated card testing and overspending.
CARD_TESTING_CATEGORY = "Online Shopping"
OVERSPENDING_CATEGORIES = ("Wire Transfer", "Electronics", "Travel", "Online Shopping")
MIN_OVERSPENDING = 500.0


@dataclass(frozen=True)
class Campaign:
    """Time range (``start`` inclusive, ``end`` exclusive) and random seed for scenario generation."""

    start: datetime = datetime(2025, 1, 1)
    end: datetime = datetime(2026, 1, 1)
    seed: int = 42

    def __post_init__(self) -> None:
        if self.end - self.start < timedelta(hours=1):
            raise ValueError("a campaign must span at least an hour")

    def draws(self, archetype: Archetype) -> tuple[KeyedRandom, KeyedRandom]:
        """Return two random generators, one keyed by user and one keyed by row."""
        seed = f"{self.seed}/{archetype.label}"
        return KeyedRandom(seed, ("user_id",)), KeyedRandom(seed, ("user_id", "step"))

    def moment(
        self,
        user_rng: KeyedRandom,
        offset_seconds: Column | int,
        max_offset_seconds: int,
    ) -> Column:
        """Return a whole-second timestamp offset from a random per-user start that leaves room for ``max_offset_seconds``."""
        max_start_seconds = (
            int((self.end - self.start).total_seconds()) - 1 - max_offset_seconds
        )
        seconds = user_rng.integer("start", 0, max_start_seconds) + offset_seconds
        return from_micros(
            to_micros(timestamp_ntz_literal(self.start)) + seconds * MICROS_PER_SECOND
        )


DEFAULT_CAMPAIGN = Campaign()


def inject_travel(
    profiles: DataFrame,
    places: DataFrame,
    place_pairs: DataFrame,
    share: float = 0.5,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Generate two payments of 10 to 2,000 in distant cities, 2 to 10 minutes apart, for a ``share`` of users."""
    user_rng, row_rng = campaign.draws(TRAVEL)
    sampled_users = _sample_users(profiles.select("user_id"), share, user_rng)
    payments = (
        _with_random_row(sampled_users, place_pairs, "pair_id", user_rng)
        .select(
            "user_id",
            F.posexplode(F.array("from_place_id", "to_place_id")).alias(
                "step", "place_id"
            ),
        )
        .join(places, "place_id")
    )
    offset_seconds = F.col("step") * user_rng.integer("minutes", 2, 10) * 60
    scenario_columns = {
        "transaction_timestamp": campaign.moment(
            user_rng, offset_seconds, max_offset_seconds=600
        ),
        "amount": row_rng.integer("cents", 10_00, 2000_00) / CENTS_PER_UNIT,
        "merchant_category": F.lit("Travel"),
    }
    return _as_transactions(
        payments.withColumns(scenario_columns), TRAVEL, campaign, scatter_degrees=0.01
    )


def inject_velocity(
    profiles: DataFrame,
    places: DataFrame,
    share: float = 0.1,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Generate 10 to 20 payments of at most 2.00 in one city, within 55 seconds, for a ``share`` of users."""
    user_rng, row_rng = campaign.draws(VELOCITY)
    sampled_users = _sample_users(profiles.select("user_id"), share, user_rng)
    steps = F.sequence(F.lit(1), user_rng.integer("attempts", 10, 20))
    attempts = _with_random_row(sampled_users, places, "place_id", user_rng).withColumn(
        "step", F.explode(steps)
    )
    scenario_columns = {
        "transaction_timestamp": campaign.moment(
            user_rng, row_rng.integer("second", 0, 55), max_offset_seconds=55
        ),
        "amount": row_rng.integer("cents", 1, 2_00) / CENTS_PER_UNIT,
        "merchant_category": F.lit(CARD_TESTING_CATEGORY),
    }
    return _as_transactions(
        attempts.withColumns(scenario_columns), VELOCITY, campaign, scatter_degrees=0.01
    )


def inject_drift(
    profiles: DataFrame, share: float = 0.6, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Generate one payment near home, 3.5 to 8 standard deviations above the user's mean, for a ``share`` of users.

    Only users with a complete profile are sampled.
    """
    user_rng, _ = campaign.draws(DRIFT)
    complete_profiles = profiles.dropna(
        subset=["avg_amount", "std_amount", "home_lat", "home_lon"]
    )
    sampled_users = _sample_users(
        complete_profiles, share, user_rng
    ).withColumnsRenamed(
        {
            "home_city": "city",
            "home_country": "country",
            "home_lat": "latitude",
            "home_lon": "longitude",
        }
    )
    outlier_amount = F.col("avg_amount") + user_rng.uniform(
        "deviations", 3.5, 8.0
    ) * F.col("std_amount")
    scenario_columns = {
        "step": F.lit(0),
        "transaction_timestamp": campaign.moment(user_rng, 0, max_offset_seconds=0),
        "amount": F.greatest(F.round(outlier_amount, 2), F.lit(MIN_OVERSPENDING)),
        "merchant_category": user_rng.choice("category", OVERSPENDING_CATEGORIES),
    }
    return _as_transactions(
        sampled_users.withColumns(scenario_columns),
        DRIFT,
        campaign,
        scatter_degrees=0.3,
    )


def inject_all(
    profiles: DataFrame,
    places: DataFrame,
    place_pairs: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Generate all three scenarios with their default sampling fractions."""
    return union_by_name(
        [
            inject_travel(profiles, places, place_pairs, campaign=campaign),
            inject_velocity(profiles, places, campaign=campaign),
            inject_drift(profiles, campaign=campaign),
        ]
    )


def add_scenarios(transactions: DataFrame, injected: DataFrame) -> DataFrame:
    """Union real and injected transactions, adding an ``is_injected`` flag."""
    return union_by_name(
        df.select(*schemas.TRANSACTION_COLUMNS, F.lit(is_injected).alias("is_injected"))
        for df, is_injected in ((transactions, False), (injected, True))
    )


def _sample_users(
    profiles: DataFrame, share: float, user_rng: KeyedRandom
) -> DataFrame:
    """Sample each distinct profile with probability ``share``, always including the one with the lowest random value."""
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    random_value = user_rng.fraction("picked")
    return profiles.filter(
        random_value
        <= F.greatest(F.lit(share), profiles.agg(F.min(random_value)).scalar())
    ).distinct()


def _with_random_row(
    users: DataFrame, candidates: DataFrame, id_column: str, user_rng: KeyedRandom
) -> DataFrame:
    """Join each user to a random row of ``candidates``. Rows are numbered first so that ID gaps do not bias the selection."""
    numbered = running_totals(
        candidates.withColumn("all", F.lit(0)),
        "all",
        [id_column],
        {"option_number": F.lit(1)},
    )
    assignments = users.withColumn(
        "option_number", user_rng.integer(id_column, 1, candidates.count())
    )
    return assignments.join(numbered, "option_number")


def _as_transactions(
    df: DataFrame, archetype: Archetype, campaign: Campaign, scatter_degrees: float
) -> DataFrame:
    """Add transaction IDs and labels to scenario rows, and jitter their coordinates by less than ``scatter_degrees``."""
    _, row_rng = campaign.draws(archetype)
    jitter = 0.99 * scatter_degrees
    return df.withColumns(
        {
            "transaction_id": F.concat_ws(
                "/",
                F.lit(f"injected/{campaign.seed}/{archetype.label}"),
                "step",
                "user_id",
            ),
            "merchant_name": F.lit(f"{archetype.title} Scenario"),
            **{
                axis: F.round(F.col(axis) + row_rng.uniform(axis, -jitter, jitter), 6)
                for axis in schemas.COORDINATE_COLUMNS
            },
            "is_fraud": F.lit(True),
            "fraud_type": F.lit(archetype.label),
        }
    ).select(*schemas.TRANSACTION_COLUMNS)
