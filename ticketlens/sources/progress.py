"""Ticket enrichment that checkpoints its progress and can resume from any checkpoint."""

from pyspark.sql import DataFrame

from ticketlens.operators.enrichment import enrich, is_enriched, resume_point
from ticketlens.sources.datasets import KeyedDataset

NUM_CHECKPOINTS = 2


def enrich_with_checkpoints(
    tickets: DataFrame,
    details: DataFrame,
    progress: KeyedDataset,
    num_checkpoints: int = NUM_CHECKPOINTS,
) -> DataFrame:
    """Enrich any input or checkpointed tickets that are still pending, and return all tickets.

    Tickets are hashed by id into ``num_checkpoints`` buckets, each committed to ``progress``
    separately, so an interruption loses at most one bucket. ``origin`` indicates whether a ticket
    was ``saved`` before the first attempt or is ``new``, and ``action`` is the enrichment outcome.
    """
    if num_checkpoints < 1:
        raise ValueError(f"A run needs at least one save, not {num_checkpoints}.")
    all_tickets = resume_point(
        tickets.selectExpr("*", "'new' AS origin"), progress.read()
    )
    pending = all_tickets.filter(~is_enriched())
    for bucket in range(num_checkpoints):
        in_bucket = f"pmod(xxhash64(id), {num_checkpoints}) = {bucket}"
        progress.upsert(enrich(pending.filter(in_bucket), details.filter(in_bucket)))
    return progress.read().fillna({"origin": "saved", "action": "skipped"})
