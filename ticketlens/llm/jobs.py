"""Corpus processing jobs over a directory of ``documents``, ``embeddings`` and ``pages`` tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import (
    captures,
    embedding_dedup,
    exact_dedup,
    language_id,
    licences,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    substring_dedup,
    warc,
)
from ticketlens.llm.lattice import Vocabulary
from ticketlens.llm.tables import read_table
from ticketlens.llm.tokens import get_tokenizer_path
from ticketlens.runtime import get_checkpoint_dir

SOURCE_WEIGHTS = (3, 1, 2)
PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Count the words sampled from each document in a weighted mix of the sources."""
    docs_df = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs_df, weights, budget=budget, max_epochs=max_epochs, seed=seed
    )
    return mixing.count_sampled_words(plan)


def similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's same-label near-duplicate count, component and ``kept`` flag."""
    hashing = embedding_dedup.StableHashing(threshold)
    return embedding_dedup.mark_similar_vectors(
        read_table(spark, data_dir, "embeddings"), hashing
    )


def licence_scan(
    spark: SparkSession, data_dir: str, catalogue: str | None = None
) -> DataFrame:
    """Detect full-text licence matches and line-level licence notices in each document.

    ``catalogue`` is the path to a Parquet table of ``licence, text`` that replaces the built-in one.
    """
    catalogue_df = spark.read.parquet(catalogue) if catalogue else None
    return licences.scan_licences(
        read_table(spark, data_dir, "documents"), catalogue_df
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents and mark which to keep."""
    banding = near_dedup.BandingConfig(threshold, shingle_words)
    return near_dedup.mark_near_duplicates(
        read_table(spark, data_dir, "documents"), banding
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark which to keep."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def lattice_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None, refits: int = 2
) -> DataFrame:
    """Score each document's probability under a subword model and a word-frequency model.

    Both models are trained on six sevenths of the documents. ``vocabulary`` is the path to a
    SentencePiece model. To score with a unigram model's own weights, pass it with ``refits=0``.
    """
    subword_vocab = Vocabulary.load(
        vocabulary or get_tokenizer_path(SCORING_VOCABULARY)
    )
    docs_df = read_table(spark, data_dir, "documents")
    return lm_scoring.score_texts(
        docs_df, subword_vocab, _is_held_out(folds=7), refits=refits
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on three quarters of the documents."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=4)
    filters = language_id.train_filters(docs_df.filter(~is_held_out))
    texts_df = docs_df.select("doc_id", is_held_out.alias("held_out"), "text")
    return language_id.identify_languages(texts_df, filters).drop("text")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Build a manifest mapping each document chunk to its position in a training sequence."""
    docs_df = read_table(spark, data_dir, "documents")
    return packing.build_packing_manifest(
        docs_df, tokenizer or get_tokenizer_path(PACKING_TOKENIZER), capacity
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    deduplicated_df = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages as WARC transactions, then read them back and return one row per page.

    ``archive_dir`` must not exist yet. It defaults to a subdirectory of ``spark.checkpoint.dir``.
    """
    output_dir = archive_dir or f"{get_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    pages_df = read_table(spark, data_dir, "pages")
    captures.archive_pages(pages_df, output_dir, min_revisit_bytes=min_revisit_bytes)
    records_df = warc.read_records(spark, output_dir).selectExpr(
        "IF(error IS NULL, record_type, raise_error(archive || ': ' || error)) AS record_type",
        *("record_id", "concurrent_to", "refers_to", "target_uri"),
        *("payload_bytes", "payload_digest", "fields"),
    )
    return captures.resolve_archived_pages(
        captures.assemble_captures(records_df)
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "capture.record_type",
        "IF(capture.record_type = 'revisit', original_page_id, NULL) AS refers_to",
        "get(requests, 0).target_uri AS requested_uri",
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
