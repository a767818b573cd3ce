import hashlib
import random
import re
from collections import Counter

import duckdb

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import create_df, get_executed_plan
from ticketlens.llm import exact_dedup, jobs, sql


def expected_dedup_rows(rows):
    ids_by_text = {}
    for doc_id, text, *_ in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from ((i, keep_id, len(ids), i == keep_id, digest) for i in ids)


def make_skewed_rows():
    hot_key_rows = [(100 + i, "heavy") for i in range(60)] + [
        (159, "heavy"),
        (None, "heavy"),
    ]
    rare_key_rows = [(200 + i, f"light {i // 2}") for i in range(80)]
    return [
        *make_edge_case_rows(),
        *hot_key_rows,
        *rare_key_rows,
        (300, "Heavy"),
        (301, "heavy "),
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql.EXACT_DUPLICATES_SQL).fetchall()
    result_df = jobs.exact_duplicates(spark, medium_dir)
    assert collect_sorted_tuples(result_df) == sort_rows(expected)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))


def test_marks_duplicates_for_hot_keys_rare_keys_and_edge_cases(spark, many_partitions):
    docs = with_conflicting_columns(create_documents_df(spark, make_skewed_rows()))
    marked_df = exact_dedup.mark_exact_duplicates(docs, counters=4)
    assert collect_sorted_tuples(marked_df) == sort_rows(
        expected_dedup_rows(make_skewed_rows())
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_skewed_rows()))
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters=4)
    keep_ids = {
        digest: (keep_id,)
        for _, keep_id, _, _, digest in expected_dedup_rows(make_skewed_rows())
    }
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(keep_ids.values())


def test_frequent_values_satisfy_misra_gries_error_bound(spark):
    rng, num_counters = random.Random(0), 9
    values = [int(rng.paretovariate(0.7)) for _ in range(5_000)]
    df = create_df(spark, "value long", zip(values)).repartition(70)
    summary = dict(
        exact_dedup.find_frequent_values(df, "value", num_counters).collect()
    )
    assert 0 < len(summary) <= num_counters
    for value, count in Counter(values).items():
        assert (
            count - len(values) / (num_counters + 1) <= summary.get(value, 0) <= count
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_dedup.mark_exact_duplicates(create_documents_df(spark, [])).count() == 0
    )
