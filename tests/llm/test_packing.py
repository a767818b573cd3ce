import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    sample_rows,
    with_conflicting_columns,
)
from ticketlens.llm import jobs, packing
from ticketlens.llm.tokens import BatchEncoder, get_tokenizer_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x1c",
    "'s",
    "'",
]
FRAGMENTS += ["the", "ü", "é", "à", "日", "🙂", "12", ".", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunk_ends = range(
            (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
        )
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def collect_validated_sequences(packed_chunks, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    encoder = BatchEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_packer_uses_best_fit_bin_and_closes_fullest_bin():
    packer = packing.BestFitPacker(capacity=10, open_bins=2)
    placements = [packer.place(length) for length in (6, 8, 1, 10, 7, 1, 4, 2)]
    assert placements == [
        (0, 0),
        (1, 0),
        (1, 8),
        (2, 0),
        (3, 0),
        (3, 7),
        (0, 6),
        (3, 8),
    ]
    with pytest.raises(ValueError, match="fits no sequence"):
        packer.place(11)


def test_bitset_lookup_matches_linear_search():
    rng, packer, free_spaces = (
        random.Random(0),
        packing.BestFitPacker(capacity=100, open_bins=5),
        [],
    )
    for length in (rng.randint(1, 99) for _ in range(3_000)):
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=100
        )
        if best_fit_space < 100 or len(free_spaces) == 5:
            free_spaces.remove(
                best_fit_space if best_fit_space < 100 else min(free_spaces)
            )
        free_spaces += [best_fit_space - length] * (best_fit_space > length)
        assert packer.place(length)[1] == 100 - best_fit_space
        assert packer.open == len(free_spaces)


def test_packing_is_lossless_and_near_optimal_on_sample_data(spark, medium_dir, path):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows(medium_dir)]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(rows, path, 2048)
    ]
    packed_chunks = jobs.packed_pieces(spark, medium_dir).collect()
    assert sort_rows(chunk[:5] for chunk in packed_chunks) == sort_rows(expected)
    min_sequences = math.ceil(sum(chunk.length for chunk in packed_chunks) / 2048)
    assert len(collect_validated_sequences(packed_chunks, 2048)) <= 1.01 * min_sequences


def test_packing_preserves_edge_case_rows_across_partitions(
    spark, path, many_partitions
):
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        path,
        capacity=256,
    )
    packed_df = packing.pack_chunks(
        with_conflicting_columns(chunks_df), 256, open_bins=2, lane_pieces=50
    )
    packed_chunks = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_chunks) == sort_rows(
        expected_pieces(make_edge_case_rows(), path, 256)
    )
    expected_sequences = {
        sequence_id: b"".join(chunk.ids for chunk in sequence)
        for sequence_id, sequence in collect_validated_sequences(
            packed_chunks, 256
        ).items()
    }
    assert (
        dict(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
        )
        == expected_sequences
    )


def test_empty_input_returns_no_rows(spark, path):
    assert (
        packing.build_packing_manifest(create_documents_df(spark, []), path).collect()
        == []
    )
