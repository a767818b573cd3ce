"""Job that imports JSON exports written by other tools."""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlens.errors import MissingDataset, UnreadableFile
from ticketlens.operators.validation import control_totals
from ticketlens.runtime import SPARK_ERRORS, run_concurrently, is_missing_or_corrupt
from ticketlens.schemas import RAW_SCHEMAS
from ticketlens.sources.files import HadoopFileSystem, escape_glob
from ticketlens.sources.json_records import read_json_files
from ticketlens.sources.workspace import Workspace

# Exports contain only the source records, without the collector's ingestion timestamp.
EXPORT_SCHEMAS = {
    entity: StructType(
        [field for field in RAW_SCHEMAS[entity] if field.name != "fetched_at"]
    )
    for entity in ("saved_tickets", "contacts", "agents", "satisfaction_ratings")
}


def import_exports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Import JSON exports as typed tables, and return control totals for every column.

    ``data_dir`` contains saved_tickets, contacts, agents and satisfaction_ratings, each as
    ``<entity>.json`` or as an ``<entity>`` directory of such files. Integers may be written as
    decimals. The four tables atomically replace those of the previous import; if any file is
    unreadable, none is replaced. The output directory can be passed to other jobs as ``data_dir``.
    """
    exports = {
        entity: _read_export(spark, data_dir, entity) for entity in EXPORT_SCHEMAS
    }

    def write_tables(folder: str) -> None:
        run_concurrently(
            spark,
            *(partial(_write_parquet, *export, folder) for export in exports.items()),
        )

    tables_dir = escape_glob(
        Workspace(spark, work_dir).imported_tables.publish(write_tables)
    )
    totals = [
        control_totals(
            spark.read.schema(schema).parquet(f"{tables_dir}/{entity}.parquet")
        ).selectExpr(f"'{entity}' AS entity", "*")
        for entity, schema in EXPORT_SCHEMAS.items()
    ]
    return reduce(DataFrame.union, totals)


def _read_export(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    patterns = (f"{entity}.json*", f"{entity}/[^_.]*")
    paths = [
        path
        for pattern in patterns
        for path in HadoopFileSystem(spark).glob(str(folder), pattern)
    ]
    if not paths:
        raise MissingDataset(f"There is no export of {entity} under {folder}.")
    return read_json_files(spark, paths, EXPORT_SCHEMAS[entity])


def _write_parquet(entity: str, records: DataFrame, folder: str) -> None:
    try:
        records.write.parquet(f"{folder}/{entity}.parquet")
    except SPARK_ERRORS as error:
        path_match = re.search(r"while reading file (\S+)\.", str(error))
        if not (path_match and is_missing_or_corrupt(error)):
            raise
        message = f"{path_match[1]} is not valid JSON of {entity} records; nothing was imported."
        raise UnreadableFile(message) from error
