"""Jobs that validate raw records, load the warehouse tables and query them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.codes import RESOLVED
from ticketlens.functions.times import response_hours, utc_date
from ticketlens.operators.preparation import parse_timestamps
from ticketlens.operators.validation import count_violations
from ticketlens.plans.inputs import current_tickets
from ticketlens.plans.stages import read_raw_answers
from ticketlens.schemas import MAX_STRING_LENGTHS, TIMESTAMP_COLUMNS
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace

# Pre-aggregate tickets by requester so that high-volume requesters do not skew the join.
COMPANY_REPORT_SQL = f"""
WITH requesters AS (
    SELECT requester_id,
           count(*) AS tickets,
           count_if(status = {RESOLVED}) AS resolved,
           count(satisfaction_rating) AS rated,
           sum(satisfaction_rating) AS rating_sum,
           max(created_at) AS last_ticket_at
    FROM tickets
    GROUP BY requester_id
)
SELECT contacts.company_id,
       sum(tickets) AS ticket_count,
       count(requester_id) AS requesters,
       sum(resolved) AS resolved,
       try_divide(sum(rating_sum), sum(rated)) AS csat,
       max(last_ticket_at) AS last_ticket_at
FROM requesters
LEFT JOIN contacts ON contacts.id = requester_id
GROUP BY contacts.company_id
"""


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate-key, length and timestamp violations in raw tickets, contacts and agents."""
    raw = RawTables(spark, data_dir)
    violation_dfs = [
        count_violations(raw.rows(table), max_lengths).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, max_lengths in MAX_STRING_LENGTHS.items()
    ]
    return reduce(DataFrame.union, violation_dfs)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticket's timestamp strings and derive its response hours and creation date."""
    return parse_timestamps(current_tickets(spark, data_dir)).select(
        "id",
        *TIMESTAMP_COLUMNS,
        response_hours().alias("response_hours"),
        utc_date("created_at").alias("created_date"),
    )


def etl_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite warehouse tickets, contacts and agents with cleaned data; return the tickets.

    A table whose raw input is missing is left unchanged.
    """
    raw = RawTables(spark, data_dir)
    tables = ("tickets", "contacts", "agents")
    input_dfs = {table: raw.current(table) for table in tables if raw.has(table)}
    if "tickets" in input_dfs and "description" not in raw.columns("tickets"):
        input_dfs["tickets"] = input_dfs["tickets"].drop("description")
    warehouse = Workspace(spark, work_dir).warehouse
    warehouse.load(**input_dfs, satisfaction_ratings=read_raw_answers(raw))
    return warehouse.tickets.read().drop("sentiment_label", "sentiment_score")


def contacts_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse contacts with each contact's latest fetch and return them."""
    warehouse = Workspace(spark, work_dir).warehouse
    warehouse.load(contacts=RawTables(spark, data_dir).current("contacts"))
    return warehouse.contacts.read()


def agents_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse agents and return them."""
    warehouse = Workspace(spark, work_dir).warehouse
    warehouse.load(agents=RawTables(spark, data_dir).current("agents"))
    return warehouse.agents.read()


def adhoc_sql_companies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sql: str = COMPANY_REPORT_SQL,
    reload: bool = True,
) -> DataFrame:
    """Run SQL against the warehouse; by default, report ticket volume and CSAT per company.

    The tables are loaded first unless ``reload`` is False.
    """
    workspace = Workspace(spark, work_dir)
    if reload:
        etl_load(spark, data_dir, workspace.folder)
    return workspace.warehouse.sql(sql)
