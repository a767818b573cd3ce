"""Score texts by their marginal probability over all subword segmentations.

Pieces never span whitespace, so a text's lattice is the concatenation of its word lattices and its
log probability is the sum of the word log probabilities. The forward algorithm therefore runs once
per distinct word in the corpus. Scores for a bounded number of frequent words are broadcast and
summed map-side. The remaining words are joined, and none is frequent enough to skew the join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.batches import (
    lengths_to_offsets,
    get_binary_buffers,
    column_to_numpy,
    iter_chunk_ranges,
    split_text_batches,
)
from ticketlens.llm.lattice import Lattice, Trie, Vocabulary
from ticketlens.llm.tables import materialise, to_valid_utf8
from ticketlens.llm.words import split_words

# Limits on word count and word length in bytes keep the broadcast under 100 MB.
MAX_BROADCAST_WORDS = 2**21
_MAX_BROADCAST_WORD_LENGTH = 24
_TEXT_BYTES_PER_CHUNK = 2**23
_WORD_BYTES_PER_LATTICE = 2**18


def score_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    *,
    refits: int = 0,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row.

    A text's tokens are its ASCII-lower-cased words plus an end-of-text token. ``score`` is their
    log10 probability under the vocabulary's piece weights, marginalised over all segmentations.
    Before scoring, ``refits`` EM steps fit the weights to the training rows without changing the
    set of pieces. ``base_score`` is the baseline log10 probability under add-one smoothed word
    counts from the training rows. ``train_tokens`` is the total number of training tokens, and
    ``n_known`` is the number of this text's tokens seen in training.

    A row is used for training unless ``held_out`` is true. Null text is treated as empty and has
    only the end-of-text token. Texts and words are never truncated. Rows are not deduplicated, so
    null or duplicate ids pass through and a duplicate row counts twice. Other columns are ignored.
    Empty input returns an empty DataFrame. With no training rows, the weights are unchanged and
    ``base_score`` is 0.
    """
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts_df = docs.select(
        F.col("doc_id").cast("long"), held_out, to_valid_utf8().alias("text")
    )
    word_counts_df = materialise(
        texts_df.mapInArrow(_count_words, "word string, uses long, trained long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))
    )
    totals = word_counts_df.selectExpr(
        "sum(uses)", "sum(trained)", "count_if(trained > 0)"
    ).first()
    total_tokens, train_tokens, train_vocab_size = (total or 0 for total in totals)

    trie = Trie.of(vocabulary.pieces)
    log_weights = vocabulary.log_weights
    for _ in range(refits):
        log_weights = _run_em_step(
            word_counts_df, trie, log_weights, vocabulary.log_weights
        )
    word_scores_df = materialise(
        word_counts_df.mapInArrow(
            partial(_score_words, trie, log_weights),
            "word string, uses long, trained long, score double",
        )
    )
    is_frequent = (F.col("uses") > total_tokens // broadcast_words) & (
        F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    text_scores_df = _aggregate_token_scores(
        texts_df, word_scores_df, is_frequent | (F.col("word") == "")
    )
    log_total = math.log10(train_tokens + train_vocab_size + 1)
    return text_scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def _run_em_step(
    word_counts_df: DataFrame,
    trie: Trie,
    log_weights: np.ndarray,
    log_prior: np.ndarray,
) -> np.ndarray:
    """Run one EM step and return the updated log weights.

    The original vocabulary weights act as a prior averaging one pseudocount per piece.
    """
    expected_counts = (
        word_counts_df.filter("trained > 0")
        .mapInArrow(
            partial(_compute_expected_piece_counts, trie, log_weights),
            "piece long, uses double",
        )
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    piece_counts = np.exp(log_prior) * len(log_prior)
    piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
        "uses"
    ].to_numpy()
    return np.log(piece_counts / piece_counts.sum())


def _aggregate_token_scores(
    texts_df: DataFrame, word_scores_df: DataFrame, is_frequent: Column
) -> DataFrame:
    """Sum ``n_known``, ``log_counts`` and ``score`` over the tokens of each text."""
    frequent_words = (
        word_scores_df.filter(is_frequent).drop("uses").toArrow().combine_chunks()
    )
    frequent_sums_df = texts_df.mapInArrow(
        partial(
            _sum_frequent_word_scores,
            texts_df.sparkSession.sparkContext.broadcast(frequent_words),
        ),
        "doc_id long, held_out boolean, n_tokens long,"
        " n_known long, log_counts double, score double, rare array<string>",
    )
    partial_sums_df = materialise(
        frequent_sums_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums_df = (
        partial_sums_df.select("row", F.explode("rare").alias("word"))
        .join(word_scores_df.filter(~is_frequent).hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count_if(F.col("trained") > 0).alias("rare_n_known"),
            F.sum(F.log10(F.col("trained") + 1)).alias("rare_log_counts"),
            F.sum("score").alias("rare_score"),
        )
    )
    metric_columns = ("n_known", "log_counts", "score")
    return partial_sums_df.join(rare_sums_df.hint("merge"), "row", "left").withColumns(
        {
            name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in metric_columns
        }
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield total and training word counts per batch. The empty word is the end-of-text token."""
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        words = split_words(pc.ascii_lower(batch["text"]))
        is_train = ~column_to_numpy(batch, "held_out")
        train_codes = words.codes[np.repeat(is_train, np.diff(words.bounds))]
        counts = np.bincount(words.codes)
        train_counts = np.bincount(train_codes, minlength=len(counts))
        yield pa.record_batch(
            {"word": words.distinct, "uses": counts, "trained": train_counts}
        )
        yield pa.record_batch(
            {"word": [""], "uses": [len(batch)], "trained": [is_train.sum()]}
        )


def _build_lattices(
    trie: Trie, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        for start, end in iter_chunk_ranges(
            get_binary_buffers(batch["word"])[1], _WORD_BYTES_PER_LATTICE
        ):
            yield batch[start:end], Lattice(trie, batch["word"][start:end])


def _compute_expected_piece_counts(
    trie: Trie, log_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(log_weights))
    for words, lattice in _build_lattices(trie, batches):
        counts += lattice.expected_counts(
            log_weights, column_to_numpy(words, "trained")
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
    )


def _score_words(
    trie: Trie, log_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words, lattice in _build_lattices(trie, batches):
        scores = lattice.log_probabilities(log_weights) / math.log(10)
        yield words.append_column("score", pa.array(scores))


def _sum_frequent_word_scores(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum metrics over each text's frequent words and end-of-text token; list its other words."""
    frequent_words = frequent.value["word"]
    train_counts = frequent.value["trained"].to_numpy()
    word_metrics = {
        "n_known": (train_counts > 0).astype(np.int64),
        "log_counts": np.log10(train_counts + 1),
        "score": frequent.value["score"].to_numpy(),
    }
    end_token_index = pc.index(frequent_words, "").as_py()
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        words = split_words(pc.ascii_lower(batch["text"]))
        lookup_indices = (
            pc.index_in(words.distinct, frequent_words).fill_null(-1).to_numpy()
        )
        sums = {"n_tokens": np.diff(words.bounds) + 1}
        for name, values in word_metrics.items():
            word_values = np.where(lookup_indices >= 0, values[lookup_indices], 0)
            sums[name] = (
                words.text_sums(word_values, values.dtype) + values[end_token_index]
            )
        rare_words = words.distinct.take(
            words.codes[(lookup_indices < 0).take(words.codes)]
        )
        sums["rare"] = pa.ListArray.from_arrays(
            lengths_to_offsets(words.text_sums(lookup_indices < 0)), rare_words
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "held_out": batch["held_out"], **sums}
        )
