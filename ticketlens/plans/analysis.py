"""End-to-end analysis jobs."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.times import TimestampLike
from ticketlens.models import churn, satisfaction, sentiment
from ticketlens.operators.dashboards import status_shares
from ticketlens.operators.enrichment import INCLUDES, enrich, was_attempted
from ticketlens.operators.pages import parse_pages
from ticketlens.operators.preparation import prepare_tickets
from ticketlens.operators.versions import get_latest_fetch, resolve_upserts
from ticketlens.plans import stages
from ticketlens.plans.inputs import (
    AS_OF,
    current_tickets,
    build_customer_features,
    load_rated_texts,
)
from ticketlens.runtime import checkpoint, run_concurrently, is_readable
from ticketlens.schemas import (
    RATING_SCHEMA,
    DOUBLE,
    ENRICHED_TICKET_SCHEMA,
    STRING,
    TICKET_VERSION_SCHEMA,
    build_schema,
)
from ticketlens.sources.datasets import Dataset
from ticketlens.sources.landing import land_entities
from ticketlens.sources.model_store import ModelStore
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace

TICKET_FILE_SCHEMA = build_schema(
    ENRICHED_TICKET_SCHEMA, sentiment_label=STRING, sentiment_score=DOUBLE
)
_HEADLINE_KPIS = ("csat", "nps", "ces", "sla_compliance", "avg_response_time")
_LABEL_COUNTS = [
    f"count_if(sentiment_label = '{label}') AS {label}" for label in sentiment.LABELS
]


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    includes: Collection[str] = INCLUDES,
    language: str = "pt",
) -> DataFrame:
    """Land, enrich and load all entities, train the models, record KPIs and return a summary row.

    A failure in landing or loading aborts the run. Failures in later stages are logged and the
    run continues.
    """
    workspace = Workspace(spark, work_dir)
    warehouse = workspace.warehouse
    warehouse.load(
        **land_entities(RawTables(spark, data_dir), workspace, includes=includes)
    )
    metrics = stages.analyse_stored_tickets(workspace, as_of, language)

    counts = warehouse.tickets.read().selectExpr("count(*) AS tickets", *_LABEL_COUNTS)
    return counts.select(
        "tickets",
        warehouse.contacts.read().selectExpr("count(*)").scalar().alias("contacts"),
        warehouse.agents.read().selectExpr("count(*)").scalar().alias("agents"),
        *_metric_columns(metrics, *_HEADLINE_KPIS),
        *sentiment.LABELS,
    )


def incremental_analysis_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    date: TimestampLike = "2025-02-01T00:00:00Z",
    includes: Collection[str] = INCLUDES,
    language: str = "pt",
    model_name: str | None = None,
) -> DataFrame:
    """Apply new pages and updates to the stored tickets, then refresh sentiment and KPIs.

    Records are upserted into the workspace's current tickets, which are initialised from the full
    extract, so the result is idempotent and independent of how records are batched across runs.
    Malformed pages and records are quarantined, and the KPIs are recorded under ``date``. Returns
    every stored ticket with the ``source`` of its latest version, and the KPIs.
    """
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    target = stages.get_upsert_target(raw, workspace)
    incoming_batches = []
    if raw.has("ticket_updates"):
        incoming_batches.append(
            raw.rows("ticket_updates").withColumn("source", F.lit("update"))
        )
    if raw.has("ticket_pages"):
        records = parse_pages(raw.current("ticket_pages")).withColumn(
            "source", F.lit("page")
        )
        stages.quarantine_bad_records(records, workspace)
        incoming_batches.append(
            records.filter("problem IS NULL").select(TICKET_VERSION_SCHEMA.names)
        )
    if incoming_batches:
        versions = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), incoming_batches
        )
        target.upsert(resolve_upserts(target.read(), versions))

    current = target.read()
    enriched = enrich(current, raw.current("ticket_details"), includes)
    prepared = prepare_tickets(enriched, stages.read_raw_answers(raw))
    stored = stages.store_with_sentiment(prepared, workspace, language, model_name)
    metrics = stages.record_kpis(workspace, date)
    return stored.join(current.select("id", "source"), "id").select(
        *("id", "source", "subject", "status", "status_name", "priority", "created_at"),
        *(
            "updated_at",
            "requester_id",
            "responder_id",
            "group_id",
            "tags",
            "cleaned_text",
        ),
        *("satisfaction_rating", "sentiment_label", "sentiment_score"),
        *_metric_columns(metrics, *_HEADLINE_KPIS),
    )


def process_enriched_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tickets_path: str | None = None,
    ratings_path: str | None = None,
    as_of: TimestampLike = AS_OF,
    language: str = "pt",
) -> DataFrame:
    """Load and analyse a JSON file of enriched tickets, and return a summary by status.

    Paths default to the workspace's files, which are landed from the raw tables if they do not
    exist yet. Missing tickets abort the run; missing or unreadable ratings do not.
    """
    workspace = Workspace(spark, work_dir)
    ensure_landed = partial(_ensure_landed, RawTables(spark, data_dir), workspace)
    tickets_path = tickets_path or ensure_landed("saved_tickets", "enriched_tickets")
    ratings_path = ratings_path or ensure_landed(
        "satisfaction_ratings", "satisfaction_ratings"
    )
    tickets = get_latest_fetch(
        Dataset(spark, tickets_path, TICKET_FILE_SCHEMA, "json").read()
    )
    ratings_file = Dataset(spark, ratings_path, RATING_SCHEMA, "json")
    ratings = ratings_file.read() if ratings_file.is_readable() else None

    workspace.warehouse.load(tickets, satisfaction_ratings=ratings)
    metrics = stages.analyse_stored_tickets(workspace, as_of, language)

    stored = workspace.warehouse.tickets.read()
    count_exprs = [
        "count(*) AS total_tickets",
        "count(satisfaction_rating) AS rated",
        *_LABEL_COUNTS,
    ]
    overall_counts = stored.selectExpr(f"struct({', '.join(count_exprs)})").scalar()
    return (
        status_shares(stored)
        .withColumn("overall", overall_counts)
        .select(
            "status_name",
            "ticket_count",
            "pct",
            "overall.total_tickets",
            tickets.select(F.count_if(was_attempted())).scalar().alias("enriched"),
            "overall.rated",
            *_metric_columns(metrics, "csat", "nps", "ces"),
            *[f"overall.{label}" for label in sentiment.LABELS],
        )
    )


def models_load_or_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Train and save any missing models, then check that predictions match after reloading.

    Run 1 loads or trains each model and scores all rows. Run 2 reopens the model store to
    simulate a restart and counts the predictions that changed.
    """
    model_dir = Workspace(spark, work_dir).models.folder
    texts = load_rated_texts(spark, data_dir)
    customers = build_customer_features(
        current_tickets(spark, data_dir, labelled=True), as_of
    )

    def run_scoring(name: str) -> tuple[str, DataFrame]:
        store = ModelStore(spark, model_dir)
        predictions = checkpoint(_predict(name, store, texts, customers))
        return store.actions.get(name, "fallback"), predictions

    def compare_runs(name: str) -> DataFrame:
        (first_action, first_run), (second_action, second_run) = run_scoring(
            name
        ), run_scoring(name)
        changed_expr = (
            "count(*) - count_if(a.label = b.label AND abs(a.score - b.score) <= 1e-9)"
        )
        report_expr = f"""stack(2,
            1, '{name}', '{first_action}', count(a.score), avg(a.score), 0L,
            2, '{name}', '{second_action}', count(b.score), avg(b.score), {changed_expr}
        ) AS (run_no, model, action, rows_scored, mean_score, rows_changed)"""
        return (
            first_run.alias("a")
            .join(second_run.alias("b"), "id", "full")
            .selectExpr(report_expr)
        )

    checks = [
        partial(compare_runs, model.NAME) for model in (sentiment, churn, satisfaction)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *checks))


def _predict(
    name: str, store: ModelStore, texts: DataFrame, customers: DataFrame
) -> DataFrame:
    if name == sentiment.NAME:
        scored = sentiment.load_or_train(store, texts).predict(texts)
        columns = ("id", "sentiment_label", "sentiment_score")
    elif name == churn.NAME:
        scored = churn.predict(churn.load_or_train(store, customers), customers)
        columns = ("requester_id", "churn_prediction", "churn_probability")
    else:
        scored = satisfaction.predict(
            satisfaction.load_or_train(store, customers), customers
        )
        columns = ("requester_id", "'none'", "satisfaction_score")
    return scored.selectExpr(*columns).toDF("id", "label", "score")


def _ensure_landed(raw: RawTables, workspace: Workspace, table: str, name: str) -> str:
    dataset = workspace.landed(name)
    if not dataset.exists() and raw.has(table) and is_readable(raw.rows(table)):
        dataset.replace(raw.rows(table))
    return dataset.path


def _metric_columns(metrics: dict[str, float], *names: str) -> list[Column]:
    return [F.lit(metrics.get(name)).cast("double").alias(name) for name in names]
