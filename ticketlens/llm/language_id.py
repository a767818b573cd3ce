"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same size
and hash functions and are stored cell by cell, one bit per language, so a single lookup returns
a bitmask of all languages that contain an n-gram. A text's hits are counted per language and
corrected for that filter's false positive rate, and the highest-scoring language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.errors import TicketLensError
from ticketlens.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    get_binary_buffers,
    segment_sum,
    mix64,
    get_parent_indices,
    iter_chunk_ranges,
    split_text_batches,
)
from ticketlens.llm.tables import materialise, to_valid_utf8
from ticketlens.llm.words import split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_ORDERS = (1, 3, 4)
_NUM_HASH_FUNCTIONS = 3
_PAGE_BYTES = 2**16
_TEXT_BYTES_PER_CHUNK = 2**23
_WORD_BYTES_PER_CHUNK = 2**16


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i`` of ``cells[c]`` (LSB first) is cell ``c`` of the filter for ``languages[i]``.
    """

    languages: list[str]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        lang_indices = range(len(self.languages))
        set_bit_counts = [
            np.count_nonzero(self.cells[:, i // 8] & 1 << i % 8) for i in lang_indices
        ]
        return (np.array(set_bit_counts) / (len(self.cells) + 1)) ** _NUM_HASH_FUNCTIONS


def train_filters(
    labelled_df: DataFrame, cells: int = 2**22, min_freq_ratio: float = 0.25
) -> LanguageFilters:
    """Train one Bloom filter per language from the ``text`` and ``lang`` columns.

    An n-gram is added to a language's filter if its relative frequency in that language is at
    least ``min_freq_ratio`` times its maximum across languages. This excludes quotations,
    boilerplate and mislabelled text. The relative frequency must also be at least ``4 / cells``,
    so that no filter saturates regardless of corpus size. Rows with a null ``lang`` or without
    letters are ignored; if no rows remain, the result contains no languages.
    """
    ngram_counts_df = materialise(
        labelled_df.filter("lang IS NOT NULL")
        .select(F.col("lang").cast("string"), to_valid_utf8().alias("text"))
        .mapInArrow(_count_ngrams, "lang string, ngram long, uses double")
        .groupBy("lang", "ngram")
        .agg(F.sum("uses").alias("uses"))
    )
    lang_totals_df = ngram_counts_df.groupBy("lang").agg(F.sum("uses").alias("total"))
    lang_totals = dict(
        lang_totals_df.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_totals) > MAX_LANGUAGES:
        raise TicketLensError(
            f"The column lang holds more than {MAX_LANGUAGES} languages."
        )
    planes = -(-len(lang_totals) // 8)
    filter_bytes = np.zeros(cells * planes, np.uint8)
    if lang_totals:
        lang_index = (
            F.array_position(F.lit(list(lang_totals)), F.col("lang")) - 1
        ).cast("int")
        rel_freq = F.col("uses") / F.lit(list(lang_totals.values()))[lang_index]
        selected_ngrams_df = (
            ngram_counts_df.select(
                "ngram", lang_index.alias("language"), rel_freq.alias("share")
            )
            .filter(F.col("share") >= 4 / cells)
            .withColumn("highest", F.max("share").over(Window.partitionBy("ngram")))
            .filter(F.col("share") >= min_freq_ratio * F.col("highest"))
        )
        for page, bits in _build_filter_pages(
            selected_ngrams_df, cells, planes
        ).collect():
            page_view = filter_bytes[page * _PAGE_BYTES : (page + 1) * _PAGE_BYTES]
            page_view[:] = np.frombuffer(bits, np.uint8, len(page_view))
    return LanguageFilters(list(lang_totals), filter_bytes.reshape(cells, planes))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns to ``docs``, replacing them if they exist.

    The prediction uses the full text and no other column. ``score`` is the estimated fraction of
    the text's n-grams that are characteristic of the language; ties go to the language with the
    most training text. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if ``filters`` has no languages. Rows are scored independently, so duplicates get the
    same prediction. Empty input returns an empty DataFrame.
    """
    broadcast_cells = docs.sparkSession.sparkContext.broadcast(filters.cells)
    languages = filters.languages
    fp_rates = filters.false_positive_rates()

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(languages, broadcast_cells, fp_rates, texts)

    prediction = predict(F.when(_has_letter(), to_valid_utf8()).otherwise(""))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows that score at least ``min_score`` in any language, preserving all columns.

    If ``filters`` has no languages, texts cannot be scored and only those without letters are
    dropped.
    """
    if not filters.languages:
        return docs.filter(_has_letter())
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), filters
    )
    return scored_df.filter(F.col("score") >= min_score).select("row.*")


def _has_letter() -> Column:
    return to_valid_utf8().rlike(r"\p{L}")


def _build_filter_pages(ngrams_df: DataFrame, cells: int, planes: int) -> DataFrame:
    """Pack the filter bytes into pages, so the driver collects no more than the filters' size."""
    filter_bytes_df = (
        ngrams_df.mapInArrow(partial(_set_bits, cells, planes), "place long, bits long")
        .groupBy("place")
        .agg(F.bit_or("bits").alias("bits"))
        .withColumn("page", F.expr(f"place DIV {_PAGE_BYTES}"))
    )
    return filter_bytes_df.groupBy("page").applyInArrow(
        _fill_page, "page long, bits binary"
    )


def _set_bits(
    cells: int, planes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plane, bit = np.divmod(batch["language"].to_numpy().astype(np.int64), 8)
        for indices in _iter_probe_indices(
            batch["ngram"].to_numpy().view(np.uint64), cells
        ):
            yield pa.record_batch({"place": indices * planes + plane, "bits": 1 << bit})


def _fill_page(rows: pa.Table) -> pa.Table:
    page = np.zeros(_PAGE_BYTES, np.uint8)
    page[rows["place"].to_numpy() % _PAGE_BYTES] = rows["bits"].to_numpy()
    return pa.table({"page": rows["page"][:1], "bits": [page.tobytes()]})


def _iter_probe_indices(ngrams: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """Yield the cell indices of the n-grams, one array per hash function."""
    hashes = mix64(ngrams)
    for _ in range(_NUM_HASH_FUNCTIONS):
        yield (hashes >> np.uint64(33)).view(np.int64) * cells >> 31
        hashes *= GOLDEN_GAMMA


def _extract_ngrams(words: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (word slice, n-gram hashes, per-word offsets) for each word chunk and n-gram order.

    An n-gram is a sequence of lower-cased letters and marks that may begin or end with a
    boundary. Any other character is treated as a boundary.
    """
    for start, end in iter_chunk_ranges(
        get_binary_buffers(words)[1], _WORD_BYTES_PER_CHUNK
    ):
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words[start:end]), "", " "
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        code_points = np.frombuffer(
            get_binary_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        alphabet = np.flatnonzero(np.bincount(code_points))
        symbol_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
        symbol_lookup[alphabet] = [
            cp * (category(chr(cp))[0] in "LM") for cp in alphabet.tolist()
        ]
        symbols = np.append(
            symbol_lookup.take(code_points), np.zeros(max(NGRAM_ORDERS), np.uint64)
        )

        hashes = np.zeros(len(code_points), np.uint64)
        is_valid = symbols[: len(code_points)] > 0
        for order in range(1, max(NGRAM_ORDERS) + 1):
            last_symbols = symbols[order - 1 :][: len(code_points)]
            hashes = (hashes + np.uint64(1)) * GOLDEN_GAMMA + last_symbols
            if order == 2:
                is_valid = is_valid | (last_symbols > 0)
            elif order > 2:
                is_valid = is_valid & (symbols[order - 2 :][: len(code_points)] > 0)
            if order in NGRAM_ORDERS:
                positions = np.flatnonzero(is_valid)
                yield slice(start, end), hashes.take(positions), np.searchsorted(
                    positions, offsets
                )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in split_text_batches([lang_batch], _TEXT_BYTES_PER_CHUNK):
                words = split_words(chunk["text"])
                word_counts = np.bincount(words.codes, None, len(words.distinct))
                partial_counts = [
                    _sum_weights_by_value(
                        hashes.view(np.int64),
                        word_counts[word_slice][get_parent_indices(offsets)],
                    )
                    for word_slice, hashes, offsets in _extract_ngrams(words.distinct)
                ]
                if partial_counts:
                    ngrams, counts = _sum_weights_by_value(
                        *map(np.concatenate, zip(*partial_counts))
                    )
                    labels = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch(
                        {"lang": labels, "ngram": ngrams, "uses": counts}
                    )


def _sum_weights_by_value(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), weights)
    return encoded.dictionary.to_numpy(), totals.astype(np.float64)


def _predict(
    languages: list[str], cells: Broadcast, fp_rates: np.ndarray, texts: pa.Array
) -> pa.Array:
    lang_indices = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    for start, end in (
        iter_chunk_ranges(get_binary_buffers(texts)[1], _TEXT_BYTES_PER_CHUNK)
        if languages
        else ()
    ):
        hits, ngram_counts = _count_filter_hits(
            cells.value, len(languages), texts[start:end]
        )
        # Correct for false positives: n lookups with t true members average t + (n - t) * rate hits.
        match_rates = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )
        lang_indices[start:end] = np.where(
            ngram_counts > 0, match_rates.clip(0).argmax(axis=1), len(languages)
        )
        scores[start:end] = match_rates.max(axis=1).clip(0, 1)
    labels = pa.array([*languages, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _count_filter_hits(
    cells: np.ndarray, num_languages: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's filter hits per language and its total n-gram count."""
    words = split_words(texts)
    hits = np.zeros((num_languages, len(words.distinct)), np.int32)
    ngram_counts = np.zeros(len(words.distinct), np.int32)
    for word_slice, hashes, offsets in _extract_ngrams(words.distinct):
        probes = [
            cells.take(indices, axis=0)
            for indices in _iter_probe_indices(hashes, len(cells))
        ]
        masks = np.bitwise_and.reduce(probes)
        ngram_counts[word_slice] += np.diff(offsets)
        for i in range(num_languages):
            hits[i, word_slice] += segment_sum(
                masks[:, i // 8] >> i % 8 & 1, offsets, np.int32
            )
    return np.column_stack([words.text_sums(row) for row in hits]), words.text_sums(
        ngram_counts
    )
