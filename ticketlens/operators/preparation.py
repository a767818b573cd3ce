"""Transform raw records into flat, typed rows for the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.codes import status_name
from ticketlens.functions.tags import join_tags
from ticketlens.functions.text import clean_text
from ticketlens.functions.times import parse_instant
from ticketlens.operators.ratings import with_ratings
from ticketlens.schemas import (
    WAREHOUSE_AGENT_SCHEMA,
    WAREHOUSE_CONTACT_SCHEMA,
    WAREHOUSE_TICKET_SCHEMA,
    TIMESTAMP_COLUMNS,
    conform_to_schema,
)


def parse_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Parse the given timestamp columns, or all known ones, skipping missing or non-string ones."""
    dtypes = dict(df.dtypes)
    string_columns = [
        name for name in columns or TIMESTAMP_COLUMNS if dtypes.get(name) == "string"
    ]
    return df.withColumns({name: parse_instant(name) for name in string_columns})


def flatten_collections(df: DataFrame) -> DataFrame:
    """Join a ``tags`` array into one string and serialize nested ``custom_fields`` as JSON."""
    dtypes = dict(df.dtypes)
    flat_columns = {}
    if dtypes.get("tags", "").startswith("array"):
        flat_columns["tags"] = join_tags("tags")
    if dtypes.get("custom_fields", "").startswith(("map", "array", "struct")):
        flat_columns["custom_fields"] = F.to_json(
            "custom_fields", {"ignoreNullFields": "false"}
        )
    return df.withColumns(flat_columns)


def with_cleaned_text(tickets: DataFrame) -> DataFrame:
    """Add ``cleaned_text`` from ``description``, or from ``subject`` if that column is missing."""
    source = next((c for c in ("description", "subject") if c in tickets.columns), None)
    return tickets.withColumn(
        "cleaned_text", clean_text(source) if source else F.lit("")
    )


def extract_readable_text(enriched_df: DataFrame) -> DataFrame:
    """Return a human-readable ``cleaned_text`` and its ``source`` for each enriched ticket.

    Prefers the plain-text description to the HTML one, and strips accents without splitting words.
    """
    source = F.expr("""CASE
        WHEN description_text IS NOT NULL THEN 'plain'
        WHEN description IS NOT NULL THEN 'html'
        ELSE 'none'
    END""")
    cleaned = clean_text(
        F.coalesce("description_text", "description"), strip_marks=True
    )
    return enriched_df.select(
        "id", source.alias("source"), cleaned.alias("cleaned_text")
    )


def with_sentiment(tickets: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join ``sentiment_label`` and ``sentiment_score`` onto tickets by id."""
    sentiment_df = labels.selectExpr(
        "ticket_id AS id", "sentiment_label", "sentiment_score"
    )
    return tickets.drop("sentiment_label", "sentiment_score").join(
        sentiment_df, "id", "left"
    )


def prepare_tickets(tickets: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Conform raw tickets, unique by id, to the warehouse schema, rated by their latest answer."""
    rated_df = with_ratings(tickets.withColumn("id", F.expr("bigint(id)")), answers)
    flat_df = with_cleaned_text(flatten_collections(parse_timestamps(rated_df)))
    return conform_to_schema(flat_df, WAREHOUSE_TICKET_SCHEMA).withColumn(
        "status_name", status_name("status")
    )


def prepare_contacts(contacts: DataFrame) -> DataFrame:
    """Conform raw contacts to the warehouse schema. Names and addresses are left unchanged."""
    return conform_to_schema(
        flatten_collections(parse_timestamps(contacts)), WAREHOUSE_CONTACT_SCHEMA
    )


def prepare_agents(agents: DataFrame) -> DataFrame:
    """Conform raw agents to the warehouse schema."""
    return conform_to_schema(parse_timestamps(agents), WAREHOUSE_AGENT_SCHEMA)
