"""Word-level sentiment attribution using a local linear surrogate fitted on perturbed texts.

The method is LIME (Ribeiro et al., 2016). Spark partitions and tokenizes the texts. Perturbations
(copies with words masked out) are scored within each task using NumPy, since materializing them as
rows would multiply the corpus size by the number of perturbations. Texts with the same number of
distinct words share one design matrix, and are scored and fitted as a batch.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.terms import words
from ticketlens.models.sentiment import SentimentModel
from ticketlens.models.term_index import TermClassifier
from ticketlens.operators.sampling import SEED
from ticketlens.runtime import repartition_by_row_count

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_WORDS = 10
_KEEP_PROBABILITY = 0.7
_PERTURBATIONS_PER_WORD = 4
_MIN_PERTURBATIONS = 64
_RIDGE = 0.01
_TOLERANCE = 1e-12
# Perturbations are generated and scored in blocks of about this many words.
_WORDS_AT_ONCE = 1_000_000
# Up to this many distinct words, materialize the covariance matrix and use a direct solver.
_MOST_WORDS_IN_MATRIX = 2_000


def explain_words(
    model: SentimentModel, texts: DataFrame, top_n: int = TOP_WORDS
) -> DataFrame:
    """Return the ``top_n`` words per ``id`` that most affect the predicted label's probability.

    A positive ``weight`` means that the word supports the label. ``position`` ranks the words by
    absolute weight, breaking ties by word. Uses four perturbations per distinct word, with no cap.
    """
    surrogate = _Surrogate(model.classifier())

    @F.arrow_udf(
        "array<struct<position int, sentiment_label string, word string, weight double>>"
    )
    def explain_batch(word_lists: pa.Array) -> pa.Array:
        return surrogate.explain(word_lists, top_n)

    non_empty = texts.select("id", "cleaned_text").where("trim(cleaned_text) != ''")
    attributions = explain_batch(words("cleaned_text", model.language))
    return repartition_by_row_count(non_empty, "id").select(
        "id", F.inline(attributions)
    )


def _generate_word_masks(
    distinct_words: int, words_per_sample: int
) -> Iterator[np.ndarray]:
    """Yield blocks of masks (True keeps a word), regenerated on each call to limit memory use."""
    n_samples = max(_PERTURBATIONS_PER_WORD * distinct_words, _MIN_PERTURBATIONS)
    rng = np.random.default_rng(SEED)
    block_size = max(1, _WORDS_AT_ONCE // words_per_sample)
    for start in range(0, n_samples, block_size):
        masks = (
            rng.random((min(block_size, n_samples - start), distinct_words))
            < _KEEP_PROBABILITY
        )
        masks[0] |= start == 0
        yield masks


def _conjugate_gradients(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` row by row for a symmetric positive definite operator."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (numerator / np.where(denominator > 0, denominator, np.inf))[:, None]

    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    error = (residual**2).sum(axis=1)
    while error.max() > _TOLERANCE**2:
        product = matvec(direction)
        step_size = safe_divide(error, (direction * product).sum(axis=1))
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_error = error
        error = (residual**2).sum(axis=1)
        direction = residual + safe_divide(error, prev_error) * direction
    return solution


class _Surrogate:
    """Linear surrogate that regresses a classifier's probabilities on word presence, per text."""

    def __init__(self, classifier: TermClassifier):
        self.classifier = classifier
        self.index = classifier.index

    def explain(self, texts: pa.ListArray, top_n: int) -> pa.ListArray:
        """Return each tokenized text's ``top_n`` distinct words with position, label and weight."""
        encoded = texts.flatten().dictionary_encode()
        lengths = texts.value_lengths().to_numpy()
        labels, _ = self.classifier.classify(texts)
        text, token_ids = self.index.numbered(texts)
        key_idx, unique_keys = pd.factorize(text << 32 | encoded.indices.to_numpy())
        text_ids, word_codes = np.divmod(unique_keys, 1 << 32)
        n_distinct = np.bincount(text_ids, minlength=len(texts))
        offsets = np.append(0, n_distinct.cumsum())

        weights = np.empty(offsets[-1])
        word_idx = key_idx - offsets[text]
        sizes = n_distinct[text]
        for size in np.unique(n_distinct[n_distinct > 0]):
            rows, tokens = n_distinct == size, sizes == size
            coef = self._fit_alike(
                token_ids[tokens], word_idx[tokens], lengths[rows], labels[rows]
            )
            weights[offsets[:-1][rows, None] + np.arange(size)] = coef.round(9)

        lexical_rank = pc.rank(encoded.dictionary).to_numpy()[word_codes]
        positions = np.arange(len(text_ids)) - offsets[text_ids] + 1
        top_idx = np.lexsort([lexical_rank, -np.abs(weights), text_ids])[
            positions <= top_n
        ]
        columns = {
            "position": pa.array(positions[positions <= top_n], pa.int32()),
            "sentiment_label": self.classifier.labels.take(labels[text_ids[top_idx]]),
            "word": encoded.dictionary.take(word_codes[top_idx]),
            "weight": pa.array(weights[top_idx]),
        }
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids[top_idx], np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays(list(columns.values()), list(columns)),
        )

    def _fit_alike(
        self,
        token_ids: np.ndarray,
        word_idx: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Fit ridge weights for texts that have the same number of distinct words.

        ``word_idx`` maps each token to its index among the distinct words of its text.
        """
        text_ids = np.arange(len(lengths))
        n_words = word_idx.max() + 1
        text = np.repeat(text_ids, lengths)
        terms = np.empty((len(text_ids), n_words), np.int64)
        terms[text, word_idx] = self.index.words(token_ids)
        word_sums = self._sums(
            terms, np.bincount(text * n_words + word_idx).reshape(terms.shape)
        )
        intercepts = self.classifier.intercepts[:, None, None]

        n_samples, sum_x, sum_y, sum_xy = 0, 0, 0, 0
        for masks in _generate_word_masks(n_words, len(text)):
            bigram_sums = self._pair_sums(token_ids, text, masks.T.copy()[word_idx])
            sq_norms, *dot_products = word_sums @ masks.T + bigram_sums
            logits = (
                dot_products / np.sqrt(np.where(sq_norms > 0, sq_norms, 1)) + intercepts
            )
            exp_logits = np.exp(logits - logits.max(axis=0))
            probs = exp_logits[labels, text_ids] / exp_logits.sum(axis=0)
            n_samples, sum_x = n_samples + len(masks), sum_x + masks.sum(axis=0)
            sum_y = sum_y + probs.sum(axis=1)
            sum_xy = sum_xy + probs @ masks
        mean_x = sum_x / n_samples
        covariances = (sum_xy - np.outer(sum_y, mean_x)) / n_samples

        def iter_blocks() -> Iterator[np.ndarray]:
            return (
                masks.astype(float) for masks in _generate_word_masks(n_words, n_words)
            )

        def covariance_matvec(vectors: np.ndarray) -> np.ndarray:
            moments = (
                sum(vectors @ block.T @ block for block in iter_blocks())
                + _RIDGE * vectors
            )
            return moments / n_samples - np.outer(vectors @ mean_x, mean_x)

        if n_words > _MOST_WORDS_IN_MATRIX:
            return _conjugate_gradients(covariance_matvec, covariances)
        gram = sum(block.T @ block for block in iter_blocks()) + _RIDGE * np.eye(
            n_words
        )
        return np.linalg.solve(
            gram / n_samples - np.outer(mean_x, mean_x), covariances.T
        ).T

    def _sums(self, terms: np.ndarray, occurrences: np.ndarray | int) -> np.ndarray:
        """Return each term's contribution to the squared norm and to each label's dot product."""
        tfidf = occurrences * self.index.idf[terms]
        return np.concatenate([[tfidf], self.classifier.slopes[:, terms]]) * tfidf

    def _pair_sums(
        self, token_ids: np.ndarray, text: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Aggregate bigram ``_sums`` per text and sample. ``masks`` has shape (tokens, samples)."""
        keys, present = map(
            np.concatenate, zip(*self._meetings(token_ids, text, masks))
        )
        order = keys.argsort()
        keys, first_idx, counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        occurrences = present[order[first_idx]].astype(float)
        is_dup = counts > 1
        dup_idx = order[np.repeat(is_dup, counts)]
        starts = counts[is_dup].cumsum() - counts[is_dup]
        occurrences[is_dup] = np.add.reduceat(present[dup_idx], starts, dtype=np.int32)

        rows, terms = np.divmod(keys, len(self.index.idf))
        coef = self._sums(terms, 1)
        offsets = np.searchsorted(rows, np.arange(text[-1] + 2)).tolist()
        sums = np.empty((len(coef), text[-1] + 1, masks.shape[1]))
        for text_id, span in enumerate(map(slice, offsets, offsets[1:])):
            sums[0, text_id] = coef[0, span] @ occurrences[span] ** 2
            sums[1:, text_id] = coef[1:, span] @ occurrences[span]
        return sums

    def _meetings(
        self, token_ids: np.ndarray, text: np.ndarray, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield in-vocabulary bigrams as encoded (text, term) keys with per-sample presence masks.

        Two tokens form a bigram in samples that keep both and mask everything between them. Each
        pair is looked up once for all samples, at increasing distances until no such gap remains.
        """
        ends = np.bincount(text).cumsum()[text]
        left = np.flatnonzero(text[:-1] == text[1:])
        distance = 1
        unpaired = masks[left]
        while True:
            right = left + distance
            term = self.index.pairs(token_ids[left], token_ids[right])
            has_right = masks[right]
            known = term >= 0
            yield (text[left] * len(self.index.idf) + term)[known], unpaired[
                known
            ] & has_right[known]
            unpaired &= ~has_right
            active = unpaired.any(axis=1) & (right + 1 < ends[left])
            if not active.any():
                return
            left = left[active]
            unpaired = unpaired[active]
            distance = distance + 1
