"""Convert ticket tags between raw arrays and stored comma-separated strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIMMED_TAG_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def join_tags(tags: Column | str) -> Column:
    """Join non-null tags with a comma and a space, preserving their values and order."""
    return F.array_join(tags, ", ")


def split_tags(text: Column | str) -> Column:
    """Split a comma-separated string into tags, trimming whitespace and dropping empty tags."""
    return F.regexp_extract_all(text, F.lit(_TRIMMED_TAG_PATTERN), 0)
