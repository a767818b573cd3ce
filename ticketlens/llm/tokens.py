"""Batch tokenization that produces exactly the same token ids as the ``tokenizers`` library."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ticketlens.errors import TicketLensError
from ticketlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
)

TOKEN_ID = np.dtype("<u4")
_CHUNKS_PER_STRING = 128
_MAX_CACHE_BYTES = 2**24


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise TicketLensError(
            f"Give the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Batch tokenizer built from a tokenizer JSON string. Adds no special tokens.

    Plain byte-level BPE never merges across word boundaries, so texts are split into chunks at
    those boundaries and the encoded chunks are cached. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._seen = pa.record_batch(
            dict.fromkeys(("chunk", "ids"), pa.array([], pa.binary()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = get_binary_buffers(texts)
        is_boundary = _find_token_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, chunk_offsets = get_binary_buffers(
            self._chunk_ids(chunks.dictionary).take(chunks.indices)
        )
        text_offsets = chunk_offsets[np.searchsorted(boundaries, offsets)]
        return id_bytes.view(TOKEN_ID), text_offsets // TOKEN_ID.itemsize

    def _chunk_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks as bytes, encoding only cache misses.

        The cache never evicts, since the chunks seen first tend to be the most common.
        """
        indices = (
            pc.index_in(chunks, self._seen["chunk"]).fill_null(-1).to_numpy().copy()
        )
        uncached = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._seen) + np.arange(len(uncached))
        encoded = pa.record_batch(
            {"chunk": uncached, "ids": self._encode_chunks(uncached)}
        )
        updated_cache = pa.concat_batches([self._seen, encoded])
        if updated_cache.nbytes <= _MAX_CACHE_BYTES:
            self._seen = updated_cache
        return updated_cache["ids"].take(indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in bulk, then split the ids by chunk using the tokens' byte lengths."""
        data, offsets = get_binary_buffers(chunks)
        # Concatenate chunks that meet at a guaranteed token boundary: one string encodes faster.
        split_mask = ~_find_token_boundaries(data)[offsets]
        split_mask[::_CHUNKS_PER_STRING] = True
        strings = (
            to_binary_array(data, offsets[split_mask]).cast(pa.string()).to_pylist()
        )
        ids = np.concatenate([self._ids(string) for string in strings or [""]])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids.view(np.uint8), id_offsets * TOKEN_ID.itemsize)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id for plain byte-level BPE, otherwise None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            _find_token_boundaries(np.frombuffer(t["content"].encode(), np.uint8)).any()
            for t in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are token boundaries regardless of wider context.

    A boundary is guaranteed before a space or newline that follows a visible character, and before
    a comma or period that follows a lowercase letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    # No whitespace character ends in a visible ASCII byte or a UTF-8 continuation byte >= 0xB0.
    is_visible = ((prev_bytes > 0x20) & (prev_bytes < 0x7F)) | (prev_bytes >= 0xB0)
    is_lowercase = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_lowercase & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    return is_boundary
