"""Pipeline stages that operate on a workspace and are shared by several jobs."""

import logging
from collections.abc import Callable
from functools import partial
from types import ModuleType
from typing import TypeVar

from pyspark.sql import DataFrame

from ticketlens.functions.times import TimestampLike, timestamp_literal
from ticketlens.models import churn, satisfaction, sentiment
from ticketlens.operators.customers import PREDICTED_SENTIMENT
from ticketlens.operators.kpis import headline_metrics
from ticketlens.operators.preparation import prepare_tickets
from ticketlens.plans.inputs import build_customer_features
from ticketlens.runtime import checkpoint, run_concurrently
from ticketlens.schemas import QUARANTINE_SCHEMA
from ticketlens.sources.datasets import KeyedDataset
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def analyse_stored_tickets(
    workspace: Workspace, as_of: TimestampLike, language: str
) -> dict[str, float]:
    """Score sentiment, fit the customer models, and record and return the KPIs keyed by name.

    A failed stage is logged and the others still run. Sentiment scoring is skipped if any
    warehouse ticket already has a label.
    """
    if not has_stored_sentiment(workspace):
        stored_df = workspace.warehouse.tickets.read()
        _try_run_stage("sentiment", _score_and_store, stored_df, workspace, language)
    _, metrics = run_concurrently(
        workspace.spark,
        partial(
            _try_run_stage, "customer model", fit_customer_models, workspace, as_of
        ),
        partial(_try_run_stage, "KPI", record_kpis, workspace, as_of),
    )
    return metrics or {}


def get_upsert_target(raw: RawTables, workspace: Workspace) -> KeyedDataset:
    """Return the table of latest ticket versions, initialising it from the full pull if absent."""
    target = workspace.current_tickets
    if not target.exists():
        target.replace_sorted(
            raw.current("tickets").selectExpr("*", "'landed' AS source")
        )
    return target


def quarantine_bad_records(parsed_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert invalid page records into the quarantine table and read back the written rows."""
    invalid_df = parsed_df.filter("problem IS NOT NULL").select(QUARANTINE_SCHEMA.names)
    return workspace.quarantine.upsert(invalid_df)


def read_raw_answers(raw: RawTables) -> DataFrame | None:
    """Return the raw satisfaction ratings, including duplicates, or None if the table is absent."""
    return raw.rows("satisfaction_ratings") if raw.has("satisfaction_ratings") else None


def has_stored_sentiment(workspace: Workspace) -> bool:
    """Return whether any warehouse ticket has a sentiment label."""
    return (
        not workspace.warehouse.tickets.read()
        .filter("sentiment_label IS NOT NULL")
        .isEmpty()
    )


def store_with_sentiment(
    tickets: DataFrame,
    workspace: Workspace,
    language: str,
    model_name: str | None = None,
) -> DataFrame:
    """Score sentiment for prepared tickets, overwrite the warehouse table and return its rows.

    If a model must be trained first, the tickets are checkpointed so that the joins and cleaning
    run only once.
    """
    if not workspace.models.has(sentiment.slot(model_name, language)):
        tickets = checkpoint(tickets)
    return _score_and_store(tickets, workspace, language, model_name)


def score_all_tickets(
    raw: RawTables, workspace: Workspace, language: str, model_name: str | None = None
) -> DataFrame:
    """Score and store the existing warehouse tickets as is, plus any raw tickets not yet loaded."""
    stored_df = workspace.warehouse.tickets.read()
    new_df = raw.current("tickets").join(stored_df, "id", "left_anti")
    tickets = stored_df.unionByName(prepare_tickets(new_df, read_raw_answers(raw)))
    return store_with_sentiment(tickets, workspace, language, model_name)


def fit_customer_models(workspace: Workspace, as_of: TimestampLike) -> None:
    """Load or train the churn and satisfaction models; one failing does not stop the other."""
    customer_features = build_customer_features(
        workspace.warehouse.tickets.read(), as_of
    )

    def fit(model_module: ModuleType) -> None:
        model_spec = model_module.slot(inputs=PREDICTED_SENTIMENT)
        _try_run_stage(
            model_module.NAME,
            model_module.load_or_train,
            workspace.models,
            customer_features,
            model_spec,
        )

    run_concurrently(workspace.spark, partial(fit, churn), partial(fit, satisfaction))


def record_kpis(workspace: Workspace, as_of: TimestampLike) -> dict[str, float]:
    """Append the warehouse tickets' headline KPIs to the metrics table and return them by name."""
    warehouse = workspace.warehouse
    metrics_df = headline_metrics(warehouse.tickets.read(), timestamp_literal(as_of))
    return dict(
        warehouse.append_metrics(metrics_df)
        .select("metric_name", "metric_value")
        .collect()
    )


def _score_and_store(
    tickets: DataFrame,
    workspace: Workspace,
    language: str,
    model_name: str | None = None,
) -> DataFrame:
    model = sentiment.load_or_train(workspace.models, tickets, language, model_name)
    return workspace.warehouse.tickets.replace(model.predict(tickets))


def _try_run_stage(
    stage: str, action: Callable[..., Result], *arguments: object
) -> Result | None:
    try:
        return action(*arguments)
    except Exception:
        log.exception("The %s stage failed; going on without it.", stage)
        return None
