import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from ticketlens.llm import bwt, jobs
from ticketlens.llm.anchors import split_into_segments
from ticketlens.llm.batches import get_binary_buffers
from ticketlens.llm.substring_dedup import remove_duplicate_substrings
from ticketlens.runtime import default_settings

STRINGS = st.lists(st.text("ab\0é", max_size=60), min_size=1, max_size=5)


def brute_force_dedup(rows, length):
    """Yield the expected ``(doc_id, n_bytes, spans, kept_bytes)`` for each distinct row."""
    seen = set()
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def collect_results(deduplicated_df):
    rows = deduplicated_df.collect()
    return sort_rows(
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in rows
    )


def list_suffixes(strings):
    return [
        text.encode()[offset:]
        for text in strings
        for offset in range(len(text.encode()) + 1)
    ]


def compute_bwt(strings):
    return bwt.transform(
        bwt.append_terminators(*get_binary_buffers(pa.array(strings)))[0]
    )


@settings(deadline=None, database=None)
@given(STRINGS)
def test_bwt_sorts_suffixes(strings):
    suffixes = list_suffixes(strings * 2)
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert compute_bwt(strings * 2).starts.tolist() == suffix_array


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(2, 40))
def test_bwt_merge_sorts_and_groups_suffixes_across_shards(shards, length):
    shards = [*shards, shards[0]]
    transforms = [compute_bwt(strings) for strings in shards]
    prefixes = [
        list_suffixes(s)[offset][:length]
        for s, t in zip(shards, transforms)
        for offset in t.starts
    ]
    merged = bwt.merge([transform.before for transform in transforms], length)
    assert merged.interleave.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    prefixes.sort()
    group_starts = [
        i for i in range(len(prefixes)) if i == 0 or prefixes[i] != prefixes[i - 1]
    ]
    assert merged.intervals(length).tolist() == [*group_starts, len(prefixes)]
    assert all(
        prefixes[i][:n] == prefixes[i - 1][:n] for i, n in enumerate(merged.common)
    )


@settings(deadline=None, database=None)
@given(STRINGS, st.integers(2, 20))
def test_segments_cover_each_window_once_with_content_defined_anchors(strings, length):
    texts = [text.encode() for text in [*strings, "ab" * 50, *strings]]
    segments = split_into_segments(*get_binary_buffers(pa.array(texts)), length)
    anchor_by_window = {}
    positions = []
    for text_index, start, num_windows, anchor in zip(
        segments.text, segments.start, segments.windows, segments.anchor
    ):
        for offset in range(start, start + num_windows):
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][offset : offset + length], anchor
                )
                == anchor
            )
            positions.append((text_index, offset))
    assert positions == [
        (i, offset)
        for i, t in enumerate(texts)
        for offset in range(len(t) - length + 1)
    ]
    assert np.all(segments.windows <= length)


def test_matches_brute_force_on_sample_data(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows(small_dir)]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(rows, 100)
    ]
    assert any(row[2] for row in expected)
    assert collect_sorted_tuples(jobs.repeated_passages(spark, small_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("length", [7, 100])
def test_salted_dedup_matches_brute_force(spark, no_broadcasts, length):
    rng = random.Random(0)
    passage = generate_text(0, 60, "aéz日")
    excerpts = [passage[: rng.randint(20, 300)] for _ in range(90)]
    texts = [
        f"{generate_text(i, i % 30)} {excerpt} {generate_text(i % 9, 9)}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        replace_random_words(generate_text(1, 300), seed, changes=5)
        for seed in range(5)
    ] + [passage] * 30
    texts += [
        "ab" * 900,
        "ba" * 50,
        "q" * 100,
        "r" * 101,
        "s" * 99,
        "s" * 99,
        generate_text(2, 30) * 2,
    ]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), length, stretches_per_salt=6
    )
    assert collect_results(deduplicated_df) == sort_rows(
        brute_force_dedup(rows, length)
    )


def test_unsalted_hot_anchor_is_merged_in_batches(spark, monkeypatch):
    monkeypatch.setattr("ticketlens.llm.substring_dedup._MOST_STRETCHES_PER_MERGE", 5)
    rows = [
        (i, f"{generate_text(i % 7, 25)} {generate_text(99, 30)} {generate_text(i, 3)}")
        for i in range(40)
    ]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        assert collect_results(
            remove_duplicate_substrings(create_documents_df(spark, rows))
        ) == sort_rows(brute_force_dedup(rows, 100))


def test_handles_edge_case_rows(spark):
    rows = [row[:2] for row in make_edge_case_rows()] + [(77, generate_text(7, 40))]
    expected = list(brute_force_dedup(rows, 100))
    expected += [row for row in expected if row[0] == 4]
    assert collect_results(
        remove_duplicate_substrings(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
