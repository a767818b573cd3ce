"""Streaming pipelines for ticket versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticketlens.functions.times import utc_date
from ticketlens.models.sentiment import SentimentModel
from ticketlens.operators.enrichment import enrich
from ticketlens.operators.preparation import with_cleaned_text, parse_timestamps
from ticketlens.operators.skew import narrowed_to
from ticketlens.operators.versions import get_latest_fetch, resolve_upserts
from ticketlens.runtime import cached
from ticketlens.schemas import (
    DATE,
    DOUBLE,
    ENRICHED_TICKET_SCHEMA,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from ticketlens.sources.datasets import Dataset, KeyedDataset
from ticketlens.streaming.repeats import deduplicate_stream
from ticketlens.streaming.sinks import write_batches_idempotently

ENRICHED_VERSION_SCHEMA = build_schema(ENRICHED_TICKET_SCHEMA, has_details=BOOLEAN)
SCORED_VERSION_SCHEMA = build_schema(
    id=LONG,
    fetched_at=TIMESTAMP,
    cleaned_text=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
DAILY_COUNT_SCHEMA = build_schema(created_date=DATE, ticket_count=LONG)
_VERSION_KEY = ["id", "fetched_at"]


def upsert_tickets(versions: DataFrame, target: KeyedDataset) -> DataStreamWriter:
    """Upsert each ticket's latest version into ``target``, writing only changed rows."""

    def upsert_batch(batch: DataFrame, tag: str) -> None:
        target.upsert(resolve_upserts(target.read(), batch), tag)

    return write_batches_idempotently(versions, target, upsert_batch)


def enrich_versions(
    versions: DataFrame, details: DataFrame, target: Dataset
) -> DataStreamWriter:
    """Append each distinct ticket version to ``target`` with its most recently fetched details."""

    def append_batch(batch: DataFrame, tag: str) -> None:
        with cached(batch):
            latest_details = get_latest_fetch(narrowed_to(details, batch, "id"))
            enriched = enrich(batch, latest_details, repeated_ids=True)
            flagged = enriched.selectExpr("*", "action = 'applied' AS has_details")
            target.append(flagged.drop("action"), tag)

    return write_batches_idempotently(
        deduplicate_stream(versions, _VERSION_KEY), target, append_batch
    )


def score_versions(
    versions: DataFrame, model: SentimentModel, target: Dataset
) -> DataStreamWriter:
    """Append each distinct ticket version to ``target`` with its cleaned text and sentiment."""
    deduplicated = deduplicate_stream(
        versions.select(*_VERSION_KEY, "description"), _VERSION_KEY
    )
    scored = model.predict(with_cleaned_text(deduplicated).drop("description"))
    return write_batches_idempotently(scored, target, target.append)


def count_daily_tickets(versions: DataFrame, target: KeyedDataset) -> DataStreamWriter:
    """Maintain the exact count of distinct tickets per UTC creation date in ``target``."""
    dates = parse_timestamps(versions).select(
        "id", utc_date("created_at").alias("created_date")
    )
    counts = (
        deduplicate_stream(dates, ["id", "created_date"])
        .dropna()
        .groupBy("created_date")
        .agg(F.expr("count(*) AS ticket_count"))
    )
    return write_batches_idempotently(counts, target, target.upsert)
