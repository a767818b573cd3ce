"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_hash digest keep_id group_size rank node copies found size score lang_pred count "
    "held_out offset lane draw spans variant lines licence content seed repeat plan_id scope first"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, changes: int = 1) -> str:
    """Return the text with ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        words[index] = f"changed{seed}"
    return " ".join(words)


def create_documents_df(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_df(spark, DOCUMENTS_SCHEMA, padded_rows).repartition(partitions)


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, duplicate ids and rows."""
    return [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\n", None, None),
        (4, generate_text(4, 40), None, "b"),
        (4, generate_text(4, 40), None, "b"),
        (5, generate_text(5, 40), "en", "b"),
        (5, generate_text(6, 40), "en", None),
        (None, generate_text(7, 40), "en", "a"),
        (None, generate_text(8, 40), "en", "a"),
        (-9, generate_text(9, 30_000), "en", "c"),
        (10, "x" * 5_000, "en", "c"),
        (
            2**62,
            "Größe 日本語 🙂 e\u0301\u00a0\u2003 \x00 <|endoftext|> it's\r\n",
            "de",
            "é",
        ),
    ]


def sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted so that the order is independent of partitioning."""
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def compute_component_ids(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
