"""Schema definitions for the raw inputs, landing datasets and warehouse tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from ``base``, extended or overridden by ``columns``."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Raw records keep source timestamps as strings; ``fetched_at`` is when the collector received the row.
TICKET_FIELDS_SCHEMA = build_schema(
    id=LONG,
    subject=STRING,
    description=STRING,
    status=INT,
    priority=INT,
    type=STRING,
    created_at=STRING,
    updated_at=STRING,
    due_by=STRING,
    fr_due_by=STRING,
    requester_id=LONG,
    responder_id=LONG,
    group_id=LONG,
    tags=ArrayType(STRING),
    satisfaction_rating=STRING,
    custom_fields=MapType(STRING, STRING),
)
TICKET_SCHEMA = build_schema(TICKET_FIELDS_SCHEMA, fetched_at=TIMESTAMP)
# ``source`` records a version's origin: ``landed`` (initial load), ``page`` or ``update``.
TICKET_VERSION_SCHEMA = build_schema(
    TICKET_SCHEMA, source=STRING, page_id=LONG, position=INT
)
QUARANTINE_SCHEMA = build_schema(
    page_id=LONG,
    position=INT,
    problem=STRING,
    raw_text=STRING,
    record=STRING,
    fetched_at=TIMESTAMP,
)
MESSAGE_FIELDS_SCHEMA = build_schema(
    id=LONG, user_id=LONG, incoming=BOOLEAN, body_text=STRING, created_at=STRING
)
MESSAGE_SCHEMA = build_schema(
    MESSAGE_FIELDS_SCHEMA, ticket_id=LONG, fetched_at=TIMESTAMP
)
REQUESTER_SCHEMA = build_schema(email=STRING, name=STRING, mobile=STRING, phone=STRING)
TICKET_DETAILS_SCHEMA = build_schema(
    id=LONG,
    requester_id=LONG,
    description=STRING,
    description_text=STRING,
    requester=REQUESTER_SCHEMA,
    conversations=ArrayType(MESSAGE_FIELDS_SCHEMA),
    fetched_at=TIMESTAMP,
)
ENRICHED_TICKET_SCHEMA = build_schema(
    TICKET_FIELDS_SCHEMA,
    description_text=STRING,
    conversations=ArrayType(MESSAGE_FIELDS_SCHEMA),
    requester_email=STRING,
    requester_name=STRING,
    requester_mobile=STRING,
    requester_phone=STRING,
    fetched_at=TIMESTAMP,
)
ENRICHMENT_PROGRESS_SCHEMA = build_schema(
    ENRICHED_TICKET_SCHEMA, origin=STRING, action=STRING
)
TICKET_PAGE_SCHEMA = build_schema(
    page_id=LONG,
    pull_id=LONG,
    page_no=INT,
    per_page=INT,
    http_status=INT,
    body=STRING,
    fetched_at=TIMESTAMP,
)
RATING_SCHEMA = build_schema(
    id=LONG,
    survey_id=LONG,
    ticket_id=LONG,
    user_id=LONG,
    agent_id=LONG,
    ratings=MapType(STRING, INT),
    feedback=STRING,
    created_at=STRING,
)
LABELLED_RATING_SCHEMA = build_schema(
    RATING_SCHEMA, rating_value=INT, rating_label=STRING
)
SENTIMENT_LABEL_SCHEMA = build_schema(
    ticket_id=LONG, sentiment_label=STRING, sentiment_score=DOUBLE
)
CONTACT_SCHEMA = build_schema(
    id=LONG,
    name=STRING,
    email=STRING,
    phone=STRING,
    company_id=LONG,
    created_at=STRING,
    updated_at=STRING,
    tags=ArrayType(STRING),
    custom_fields=MapType(STRING, STRING),
    fetched_at=TIMESTAMP,
)
AGENT_SCHEMA = build_schema(
    id=LONG,
    email=STRING,
    name=STRING,
    available=BOOLEAN,
    created_at=STRING,
    updated_at=STRING,
)
PRODUCT_SALES_SCHEMA = build_schema(product=STRING, units_sold=LONG)
REQUEST_LOG_SCHEMA = build_schema(
    request_id=LONG,
    collector_id=LONG,
    ts=TIMESTAMP,
    endpoint=STRING,
    method=STRING,
    http_status=INT,
    ratelimit_remaining=STRING,
    ratelimit_total=STRING,
)

RAW_SCHEMAS = {
    "tickets": TICKET_SCHEMA,
    "ticket_updates": TICKET_SCHEMA,
    "ticket_pages": TICKET_PAGE_SCHEMA,
    "ticket_details": TICKET_DETAILS_SCHEMA,
    "ticket_conversations": MESSAGE_SCHEMA,
    "saved_tickets": ENRICHED_TICKET_SCHEMA,
    "satisfaction_ratings": RATING_SCHEMA,
    "sentiment_labels": SENTIMENT_LABEL_SCHEMA,
    "contacts": CONTACT_SCHEMA,
    "agents": AGENT_SCHEMA,
    "product_sales": PRODUCT_SALES_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
}

LANDING_SCHEMAS = {
    "tickets": ENRICHED_TICKET_SCHEMA,
    "contacts": CONTACT_SCHEMA,
    "agents": AGENT_SCHEMA,
    "satisfaction_ratings": LABELLED_RATING_SCHEMA,
    "enriched_tickets": ENRICHED_TICKET_SCHEMA,
    "enriched_tickets_backup": ENRICHED_TICKET_SCHEMA,
    "exported_tickets": ENRICHED_TICKET_SCHEMA,
    "changed_tickets": TICKET_SCHEMA,
    "recent_ratings": LABELLED_RATING_SCHEMA,
}

WAREHOUSE_TICKET_SCHEMA = build_schema(
    id=LONG,
    subject=STRING,
    description=STRING,
    status=INT,
    status_name=STRING,
    priority=INT,
    type=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    due_by=TIMESTAMP,
    fr_due_by=TIMESTAMP,
    requester_id=LONG,
    responder_id=LONG,
    group_id=LONG,
    tags=STRING,
    satisfaction_rating=DOUBLE,
    custom_fields=STRING,
    cleaned_text=STRING,
    rating_label=STRING,
    feedback=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
WAREHOUSE_CONTACT_SCHEMA = build_schema(
    id=LONG,
    name=STRING,
    email=STRING,
    phone=STRING,
    company_id=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    tags=STRING,
    custom_fields=STRING,
)
WAREHOUSE_AGENT_SCHEMA = build_schema(
    AGENT_SCHEMA, created_at=TIMESTAMP, updated_at=TIMESTAMP
)
METRIC_SCHEMA = build_schema(
    date=TIMESTAMP, metric_name=STRING, metric_value=DOUBLE, category=STRING
)

WAREHOUSE_SCHEMAS = {
    "tickets": WAREHOUSE_TICKET_SCHEMA,
    "contacts": WAREHOUSE_CONTACT_SCHEMA,
    "agents": WAREHOUSE_AGENT_SCHEMA,
    "metrics": METRIC_SCHEMA,
}

TIMESTAMP_COLUMNS = ("created_at", "updated_at", "due_by", "fr_due_by")

# Declared maximum lengths of the warehouse string columns, in code points.
MAX_STRING_LENGTHS = {
    "tickets": {"subject": 500, "type": 50, "tags": 500, "satisfaction_rating": 50},
    "contacts": {"name": 200, "email": 200, "phone": 50, "tags": 500},
    "agents": {"name": 200, "email": 200},
}


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
        if field.name not in df.columns
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``; missing columns become null."""
    return add_missing_columns(df, schema).selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model report or vocabulary."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
