"""Write all four entities to the landing zone in one step."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from ticketlens.functions.times import TimestampLike
from ticketlens.operators.enrichment import INCLUDES, enrich
from ticketlens.operators.ratings import label_answers
from ticketlens.operators.versions import get_updated_since
from ticketlens.runtime import run_concurrently
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace


def land_entities(
    raw: RawTables,
    workspace: Workspace,
    updated_since: TimestampLike | None = None,
    with_details: bool = True,
    includes: Collection[str] = INCLUDES,
) -> dict[str, DataFrame]:
    """Overwrite the landed tickets, contacts, agents and ratings with one JSON record per id.

    Returns the datasets read back from storage, keyed by name.
    """
    tickets = get_updated_since(raw.rows("tickets"), updated_since)
    if with_details:
        tickets = enrich(tickets, raw.current("ticket_details"), includes).drop(
            "action"
        )
    entities = {
        "tickets": tickets,
        "contacts": raw.current("contacts"),
        "agents": raw.current("agents"),
        "satisfaction_ratings": label_answers(raw.current("satisfaction_ratings")),
    }
    writes = [
        partial(workspace.landed(name).replace, df) for name, df in entities.items()
    ]
    return dict(zip(entities, run_concurrently(raw.spark, *writes)))
