"""Vectorised term counting, TF-IDF and scoring for batches of texts on executors.

Words are encoded as integer IDs first, to avoid building and hashing a string for every bigram.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATORS_AS_SPACES = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))


def split_words(texts: pa.Array, stop_words: Sequence[str]) -> pa.ListArray:
    """Tokenise ``normalize_for_tokenization`` output, dropping stop words and one-byte tokens."""
    validity, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_AS_SPACES))
    buffers = [validity, offsets, translated]
    token_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
    tokens = token_lists.flatten()
    is_stop_word = pc.is_in(tokens, pa.array(stop_words, tokens.type))
    keep_mask = pc.and_not(pc.greater(pc.binary_length(tokens), 1), is_stop_word)
    prefix_counts = np.append(0, np.cumsum(keep_mask.to_numpy(zero_copy_only=False)))
    return pa.ListArray.from_arrays(
        prefix_counts[token_lists.offsets.to_numpy()], tokens.filter(keep_mask)
    )


def batch_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``doc_count`` and ``occurrences`` per unigram and bigram for each tokenised batch."""
    for batch in batches:
        (docs,) = batch.columns
        encoded = docs.flatten().dictionary_encode()
        unigrams = encoded.dictionary
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        doc_idx = np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy())
        same_doc = doc_idx[:-1] == doc_idx[1:]
        bigram_ids, codes = pd.factorize(
            (word_ids[:-1] * len(unigrams) + word_ids[1:])[same_doc]
        )
        bigram_words = map(unigrams.take, np.divmod(codes, len(unigrams)))
        bigrams = pc.binary_join_element_wise(
            *bigram_words, pa.scalar(" ", unigrams.type)
        )
        terms = pa.concat_arrays([unigrams, bigrams])

        doc_idx = np.append(doc_idx, doc_idx[1:][same_doc])
        term_idx = np.append(word_ids, len(unigrams) + bigram_ids)
        distinct_doc_terms = pd.unique(doc_idx * len(terms) + term_idx) % len(terms)
        counts = {
            "doc_count": np.bincount(distinct_doc_terms),
            "occurrences": np.bincount(term_idx),
        }
        yield pa.record_batch({"term": terms, **counts})


class TermIndex:
    """An array-backed vocabulary index.

    Word IDs start at 1, and a bigram is encoded as a two-digit number in base ``self.base``.
    A trailing zero-weight entry represents all out-of-vocabulary terms.
    """

    def __init__(self, terms: list[str], idf: list[float]):
        vocab_words = sorted({word for term in terms for word in term.split()})
        word_to_id = {
            word: word_id for word_id, word in enumerate(vocab_words, start=1)
        }
        self.known = pa.array(vocab_words, pa.string())
        self.base = len(vocab_words) + 2
        codes = [
            np.polyval([word_to_id[word] for word in term.split()], self.base)
            for term in terms
        ]
        self.terms = pd.Index(codes, dtype=np.int64)
        self.idf = np.array([*idf, 0.0])

    def numbered(self, docs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and word ID of each token."""
        doc_idx = np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy())
        word_idx = pc.index_in(docs.flatten(), self.known).fill_null(len(self.known))
        return doc_idx, word_idx.to_numpy().astype(np.int64) + 1

    def words(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the term index of each unigram, or -1 if it is out of vocabulary."""
        return self.terms.get_indexer(word_ids)

    def pairs(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        """Return the term index of each bigram, or -1 if it is out of vocabulary."""
        return self.terms.get_indexer(first_ids * self.base + second_ids)

    def counts(self, docs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (document, term, count) arrays for known terms, sorted by document and term."""
        doc_idx, word_ids = self.numbered(docs)
        bigram_idx = np.where(
            doc_idx[:-1] == doc_idx[1:], self.pairs(word_ids[:-1], word_ids[1:]), -1
        )
        doc_idx = np.append(doc_idx, doc_idx[1:])
        term_idx = np.append(self.words(word_ids), bigram_idx)
        flat_indices, occurrences = np.unique(
            (doc_idx * len(self.idf) + term_idx)[term_idx >= 0], return_counts=True
        )
        return *np.divmod(flat_indices, len(self.idf)), occurrences

    def entries(self, docs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF entries as sorted (document, term, weight) arrays."""
        doc_idx, term_idx, occurrences = self.counts(docs)
        tfidf = occurrences * self.idf[term_idx]
        return (
            doc_idx,
            term_idx,
            tfidf / np.sqrt(np.bincount(doc_idx, tfidf**2))[doc_idx],
        )

    def bags(self, docs: pa.ListArray) -> pa.StructArray:
        """Return per-document term ``indices`` (one per occurrence) and normalising ``factor``."""
        doc_idx, term_idx, occurrences = self.counts(docs)
        squared_norms = np.bincount(
            doc_idx, (occurrences * self.idf[term_idx]) ** 2, len(docs)
        )
        factors = 1 / np.sqrt(np.where(squared_norms > 0, squared_norms, 1))
        offsets = np.searchsorted(doc_idx.repeat(occurrences), np.arange(len(docs) + 1))
        indices = pa.ListArray.from_arrays(
            offsets, np.int32(term_idx).repeat(occurrences)
        )
        return pa.StructArray.from_arrays(
            [indices, pa.array(factors)], ["indices", "factor"]
        )

    def vectors(self, docs: pa.ListArray) -> pa.StructArray:
        """Return the ``indices`` and ``values`` of each document's L2-normalised TF-IDF vector."""
        doc_idx, term_idx, weights = self.entries(docs)
        offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
        arrays = [
            pa.ListArray.from_arrays(offsets, column)
            for column in (np.int32(term_idx), weights)
        ]
        return pa.StructArray.from_arrays(arrays, ["indices", "values"])


class TermClassifier:
    """A linear classifier over a ``TermIndex``; its size is bounded by the vocabulary size."""

    def __init__(
        self, index: TermIndex, labels: list[str], slopes: list, intercepts: list[float]
    ):
        self.index, self.labels = index, pa.array(labels)
        self.slopes = np.array([[*label_slopes, 0.0] for label_slopes in slopes])
        self.intercepts = np.array(intercepts)

    def classify(self, docs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted label index and its probability for each tokenised document."""
        doc_idx, term_idx, weights = self.index.entries(docs)
        dot_products = [
            np.bincount(doc_idx, slopes[term_idx] * weights, len(docs))
            for slopes in self.slopes
        ]
        logits = dot_products + self.intercepts[:, None]
        return logits.argmax(axis=0), 1 / np.exp(logits - logits.max(axis=0)).sum(
            axis=0
        )
