"""Entry points for the streaming jobs.

Each job processes the available files and returns its output table. Rerunning it with the same ``output_dir`` resumes
from its checkpoint. With a trigger ``interval`` such as '5 minutes', the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from fraudloom import filesystem, schemas
from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.operators.validation import with_date
from fraudloom.queries import derived
from fraudloom.scratch import resolve_output_dir
from fraudloom.sources.inputs import get_input_source
from fraudloom.sources.keyed import KeyedTable
from fraudloom.streaming.feed import (
    FeedHealthStream,
    FeedIngestStream,
    FeedScoringStream,
)
from fraudloom.streaming.reviews import DispositionStream, ReportMatchStream
from fraudloom.streaming.transactions import (
    AlertStream,
    MonitorStream,
    ValidationStream,
)
from fraudloom.vocabulary import DRIFT, FLAGS, TRAVEL, VELOCITY


def stream_valid_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate and deduplicate incoming transaction files, flagging rows that arrived too late for live scoring."""
    job = ValidationStream(spark, _job_output_dir(spark, output_dir, "validation"))
    job.run(get_input_source(spark, data_dir, "raw_transactions"), interval=interval)
    return job.transactions.read().drop(schemas.DATE)


def stream_impossible_travel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Generate impossible-travel alerts for incoming transactions."""
    job = AlertStream(
        spark, _job_output_dir(spark, output_dir, "travel"), TRAVEL, config
    )
    job.run(get_input_source(spark, data_dir, "raw_transactions"), interval=interval)
    return job.alerts.read().drop(schemas.DATE)


def stream_velocity_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Generate velocity-spike (card-testing) alerts for incoming transactions."""
    job = AlertStream(
        spark, _job_output_dir(spark, output_dir, "velocity"), VELOCITY, config
    )
    job.run(get_input_source(spark, data_dir, "raw_transactions"), interval=interval)
    return job.alerts.read().drop(schemas.DATE)


def stream_behavioral_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Generate spending-drift alerts for incoming transactions."""
    job = AlertStream(spark, _job_output_dir(spark, output_dir, "drift"), DRIFT, config)
    job.run(get_input_source(spark, data_dir, "raw_transactions"), interval=interval)
    return job.alerts.read().drop(schemas.DATE)


def stream_alert_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Maintain hourly aggregates of transaction volume, alerts and amount at risk per country."""
    job = MonitorStream(spark, _job_output_dir(spark, output_dir, "monitor"), config)
    job.run(get_input_source(spark, data_dir, "raw_transactions"), interval=interval)
    return job.hourly.read()


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate transactions from the live feed, and quarantine invalid messages."""
    job = FeedIngestStream(spark, _job_output_dir(spark, output_dir, "feed"))
    job.run(get_input_source(spark, data_dir, "feed_messages"), interval=interval)
    return job.transactions.read()


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Score the live feed, seeded with each user's history, which is persisted on the stream's first run."""
    output_dir = resolve_output_dir(spark, output_dir)
    history = KeyedTable(
        spark,
        _job_output_dir(spark, output_dir, "feed_history"),
        "transaction_id",
        dated_by=schemas.DATE,
    )
    if not history.exists():
        history.upsert(with_date(derived.valid(spark, data_dir)))
    job = FeedScoringStream(
        spark, _job_output_dir(spark, output_dir, "feed_scores"), history, config
    )
    job.run(get_input_source(spark, data_dir, "feed_messages"), interval=interval)
    return job.scores.read().select(
        *schemas.BASE_COLUMNS,
        *schemas.KEY_EVIDENCE_COLUMNS,
        *FLAGS,
        *schemas.PREDICTION_COLUMNS
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of the live feed's messages, rejects and late transactions."""
    job = FeedHealthStream(spark, _job_output_dir(spark, output_dir, "feed_health"))
    job.run(get_input_source(spark, data_dir, "feed_messages"), interval=interval)
    return job.hourly.read()


def stream_dispositions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the case table from incoming triage decisions."""
    job = DispositionStream(spark, _job_output_dir(spark, output_dir, "dispositions"))
    job.run(get_input_source(spark, data_dir, "triage_decisions"), interval=interval)
    return job.cases.read().select(
        "transaction_id",
        "disposition",
        "decided_at",
        "first_decided_at",
        "decision_count",
    )


def stream_report_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join incoming fraud reports to their transactions."""
    job = ReportMatchStream(spark, _job_output_dir(spark, output_dir, "report_matches"))
    sources = (
        get_input_source(spark, data_dir, table)
        for table in ("raw_transactions", "fraud_reports")
    )
    job.run(*sources, interval=interval)
    return job.matches.read()


def _job_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return a separate output directory for each job, since jobs cannot share a checkpoint."""
    return filesystem.join(resolve_output_dir(spark, output_dir), "streams", job)
