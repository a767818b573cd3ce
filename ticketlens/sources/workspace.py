"""Storage layout for job outputs."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ticketlens.runtime import get_checkpoint_dir
from ticketlens.schemas import (
    LANDING_SCHEMAS,
    QUARANTINE_SCHEMA,
    ENRICHMENT_PROGRESS_SCHEMA,
    TICKET_VERSION_SCHEMA,
)
from ticketlens.sources.commits import CommitFolder
from ticketlens.sources.datasets import Dataset, KeyedDataset
from ticketlens.sources.model_store import ModelStore
from ticketlens.sources.warehouse import Warehouse


class Workspace:
    """The root directory for a help desk's landing zone, tables, models and stream checkpoints.

    Jobs that share a workspace build on each other's output. ``folder`` defaults to a new empty
    directory under ``spark.checkpoint.dir``. On a cluster without that setting, checkpoints are
    stored under ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            folder or f"{get_checkpoint_dir(spark)}/ticketlens-{uuid.uuid4().hex}"
        )
        get_checkpoint_dir(spark, fallback=f"{self.folder}/checkpoints")

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse of tickets, contacts, agents and metrics."""
        return Warehouse(self.spark, f"{self.folder}/warehouse")

    @cached_property
    def models(self) -> ModelStore:
        """The saved models."""
        return ModelStore(self.spark, f"{self.folder}/models")

    @cached_property
    def current_tickets(self) -> KeyedDataset:
        """The latest known version of each raw ticket."""
        return self.keyed_dataset("current_tickets", TICKET_VERSION_SCHEMA, ["id"])

    @cached_property
    def quarantine(self) -> KeyedDataset:
        """The malformed pages and records from all runs, with their raw payloads."""
        return self.keyed_dataset(
            "quarantine", QUARANTINE_SCHEMA, ["page_id", "position"]
        )

    @cached_property
    def imported_tables(self) -> CommitFolder:
        """The raw tables imported from exports; each commit contains the full set of tables."""
        return CommitFolder(self.spark, f"{self.folder}/imported")

    @cached_property
    def enrichment_progress(self) -> KeyedDataset:
        """The tickets checkpointed by enrichment runs."""
        return self.keyed_dataset(
            "enrichment_progress", ENRICHMENT_PROGRESS_SCHEMA, ["id"]
        )

    def landed(self, name: str) -> Dataset:
        """Return a JSON landing dataset of raw records, for exchange with other tools."""
        return Dataset(
            self.spark, f"{self.folder}/landing/{name}", LANDING_SCHEMAS[name], "json"
        )

    def dataset(self, name: str, schema: StructType) -> Dataset:
        """Return the named Parquet dataset."""
        return Dataset(self.spark, f"{self.folder}/datasets/{name}", schema)

    def keyed_dataset(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedDataset:
        """Return the named Parquet dataset with support for upserts on ``keys``."""
        return KeyedDataset(self.spark, f"{self.folder}/datasets/{name}", schema, keys)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.folder}/streams/{name}"
