"""The warehouse tables that analysts query: tickets, contacts, agents and metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators.preparation import (
    prepare_agents,
    prepare_contacts,
    prepare_tickets,
)
from ticketlens.runtime import checkpoint, run_concurrently
from ticketlens.schemas import METRIC_SCHEMA, WAREHOUSE_SCHEMAS, conform_to_schema
from ticketlens.sources.datasets import Dataset


class Warehouse:
    """Four Parquet tables under one directory. Missing tables are created on initialisation."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            name: Dataset(spark, f"{folder}/{name}", schema)
            for name, schema in WAREHOUSE_SCHEMAS.items()
        }
        for table in self.tables.values():
            table.create_if_missing()
        self.tickets = self.tables["tickets"]
        self.contacts = self.tables["contacts"]
        self.agents = self.tables["agents"]
        self.metrics = self.tables["metrics"]

    def load(
        self,
        tickets: DataFrame | None = None,
        contacts: DataFrame | None = None,
        agents: DataFrame | None = None,
        satisfaction_ratings: DataFrame | None = None,
    ) -> None:
        """Clean the given raw records (one per id) and overwrite only the corresponding tables."""
        writes = []
        if tickets is not None:
            prepared = prepare_tickets(tickets, satisfaction_ratings)
            writes.append(partial(self.tickets.replace, prepared))
        if contacts is not None:
            writes.append(partial(self.contacts.replace, prepare_contacts(contacts)))
        if agents is not None:
            writes.append(partial(self.agents.replace, prepare_agents(agents)))
        run_concurrently(self.spark, *writes)

    def append_metrics(self, metrics: DataFrame) -> DataFrame:
        """Append metric rows, if there are any, and return them read back from storage."""
        metrics = checkpoint(conform_to_schema(metrics, METRIC_SCHEMA))
        return metrics if metrics.isEmpty() else self.metrics.append(metrics)

    def sql(self, sql_text: str, **parameters) -> DataFrame:
        """Run SQL against the warehouse tables, binding ``parameters`` to ``:name`` placeholders.

        The tables are registered as temporary views in the session.
        """
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
        return self.spark.sql(sql_text, args=parameters or None)
