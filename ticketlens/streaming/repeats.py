"""Streaming deduplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late its duplicates arrive.

    Streaming deduplication shuffles rows without a map-side combine, so a hot key would overload
    a single task. To limit skew, each task first deduplicates its own Arrow batches, sending only
    the key columns from the JVM to Python.
    """
    keys = list(keys)

    @F.arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        mask = np.zeros(len(columns[0]), bool)
        indexed = pa.table([*columns, np.arange(len(mask))], [*keys, "row"])
        groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "min")])
        mask[groups["row_min"].to_numpy()] = True
        return pa.array(mask)

    return stream.filter(is_first.asNondeterministic()(*keys)).dropDuplicates(keys)
