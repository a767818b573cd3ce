"""Dictionary-encode words so that per-word computations run once per distinct word in a batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlens.llm.batches import get_binary_buffers, segment_sum, mix64, concat_ranges

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def text_sums(self, word_values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return segment_sum(word_values.take(self.codes), self.bounds, dtype)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split strings on ASCII whitespace and dictionary-encode the words. Nulls are not allowed."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_code = pc.index(distinct, "").as_py()
    if empty_code >= 0:
        empty_indices = np.flatnonzero(codes == empty_code)
        codes = np.delete(codes, empty_indices)
        codes -= codes > empty_code
        offsets -= np.searchsorted(empty_indices, offsets)
        distinct = pa.concat_arrays([distinct[:empty_code], distinct[empty_code + 1 :]])
    return EncodedWords(distinct, codes, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    data, offsets = get_binary_buffers(strings)
    indexed_bytes = (concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)
    return mix64(segment_sum(mix64(indexed_bytes), offsets, np.uint64))
