"""Term extraction, size-limited vocabularies and L2-normalised TF-IDF vectors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.terms import (
    normalize_for_tokenization,
    get_stop_words,
    words,
    unigrams_and_bigrams,
)
from ticketlens.models.term_index import TermIndex, batch_frequencies, split_words

MAX_TERMS = 5_000
MIN_DOC_FREQUENCY = 2
MAX_DOCUMENT_SHARE = 0.95


def with_terms(texts: DataFrame, language: str = "pt") -> DataFrame:
    """Add a ``terms`` column with the unigrams and bigrams of ``cleaned_text``."""
    tokenized = texts.withColumn("terms", words("cleaned_text", language))
    return tokenized.withColumn("terms", unigrams_and_bigrams("terms"))


def count_terms(documents: DataFrame, key: str = "id") -> DataFrame:
    """Count the ``occurrences`` of each ``term`` per document, given one document per row.

    Terms are counted within each row by run-length encoding the sorted array. Grouping by document
    and term would hold nearly every term of a partition in memory and spill to disk.
    """
    run_ends = "filter(sequence(1, size(terms)), at -> NOT get(terms, at) <=> get(terms, at - 1))"
    term_counts = """transform(ends, (at, run) -> named_struct(
        'term', terms[at - 1], 'occurrences', at - coalesce(get(ends, run - 1), 0)
    ))"""
    return (
        documents.selectExpr(key, "sort_array(terms) AS terms")
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr(key, f"inline({term_counts})")
        .dropna()
    )


def build_vocabulary(
    documents: DataFrame, num_docs: int, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Select the most frequent terms that fall within the document frequency limits.

    Returns each ``term`` with its ``doc_count``, ``occurrences`` and smoothed ``idf``. Ties are
    broken by term, whereas Spark's CountVectorizer breaks them nondeterministically. Each
    document's distinct terms are prepended to its full list, so one aggregation yields both counts.
    """
    frequencies = (
        documents.selectExpr("terms", "array_distinct(terms) AS once")
        .selectExpr("*", "size(once) AS distinct_terms")
        .selectExpr(
            "distinct_terms", "posexplode(concat(once, terms)) AS (place, term)"
        )
        .groupBy("term")
        .agg(
            F.expr("count_if(place < distinct_terms) AS doc_count"),
            F.expr("count_if(place >= distinct_terms) AS occurrences"),
        )
    )
    return _select_top_terms(frequencies, num_docs, max_terms)


@dataclass(frozen=True)
class Vocabulary:
    """A model's terms, in feature vector order, with their inverse document frequencies."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls, documents: DataFrame, num_docs: int, max_terms: int = MAX_TERMS
    ) -> Self:
        """Fit a vocabulary of at most ``max_terms`` terms on ``num_docs`` documents."""
        return cls._of(build_vocabulary(documents, num_docs, max_terms))

    @classmethod
    def fit_words(
        cls, word_lists: DataFrame, num_docs: int, max_terms: int = MAX_TERMS
    ) -> Self:
        """Fit a vocabulary on the ``words`` column, without requiring precomputed bigrams."""
        return cls._fit_batches(
            word_lists.select("words"), batch_frequencies, num_docs, max_terms
        )

    @classmethod
    def fit_texts(
        cls,
        texts: DataFrame,
        num_docs: int,
        language: str = "pt",
        max_terms: int = MAX_TERMS,
    ) -> Self:
        """Fit a vocabulary on the ``cleaned_text`` column, tokenising it in batches."""
        stop_words = get_stop_words(language)

        def compute_frequencies(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenized = (split_words(batch.column(0), stop_words) for batch in batches)
            return batch_frequencies(
                pa.record_batch({"words": docs}) for docs in tokenized
            )

        normalized = texts.select(
            normalize_for_tokenization("cleaned_text").alias("text")
        )
        return cls._fit_batches(normalized, compute_frequencies, num_docs, max_terms)

    @classmethod
    def _fit_batches(
        cls, df: DataFrame, count_fn: Callable, num_docs: int, max_terms: int
    ) -> Self:
        counts = df.mapInArrow(
            count_fn, "term string, doc_count long, occurrences long"
        )
        totals = [F.sum(name).alias(name) for name in ("doc_count", "occurrences")]
        return cls._of(
            _select_top_terms(counts.groupBy("term").agg(*totals), num_docs, max_terms)
        )

    @classmethod
    def _of(cls, top_terms: DataFrame) -> Self:
        # collect() would fetch every partition's top terms; toArrow() merges them on the cluster.
        columns = top_terms.toArrow().to_pydict()
        return cls(columns["term"], columns["idf"])

    def index(self) -> TermIndex:
        """Build the index that executors use to vectorise batches of texts."""
        return TermIndex(self.terms, self.idf)

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with an L2-normalised ``features`` vector, without a shuffle."""
        # Spark rejects an empty vocabulary, so use an empty placeholder term that never matches.
        terms, idf = self.terms or [""], self.idf or [1.0]
        for stage in (
            _build_count_vectorizer(documents.sparkSession, terms)
            .setInputCol("terms")
            .setOutputCol("_tf"),
            ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_tfidf"),
            Normalizer(inputCol="_tfidf", outputCol="features"),
        ):
            documents = stage.transform(documents)
        return documents.drop("terms", "_tf", "_tfidf")

    def weights(self, documents: DataFrame, key: str = "id") -> DataFrame:
        """Return the non-zero entries of each document's vector as ``term`` and ``weight``."""
        vectors = self.vectorize(documents).select(
            key, F.unwrap_udt("features").alias("vector")
        )
        entries = vectors.selectExpr(
            key, "inline(arrays_zip(vector.indices, vector.values)) AS (place, weight)"
        )
        return entries.select(
            key, F.get(_text_array(self.terms), "place").alias("term"), "weight"
        )


def _select_top_terms(
    frequencies: DataFrame, num_docs: int, max_terms: int
) -> DataFrame:
    return (
        frequencies.filter(
            f"doc_count BETWEEN {MIN_DOC_FREQUENCY} AND {MAX_DOCUMENT_SHARE} * {num_docs}"
        )
        .orderBy(F.desc("occurrences"), "term")
        .limit(max_terms)
        .selectExpr("*", f"ln({1 + num_docs} / (1 + doc_count)) + 1 AS idf")
    )


# Passing a list to the JVM costs one Py4J call per element, so send long lists as a single string.
def _text_array(values: Iterable) -> Column:
    return F.split(F.lit("\n".join(map(str, values))), "\n")


def _build_count_vectorizer(
    spark: SparkSession, terms: list[str]
) -> CountVectorizerModel:
    java_terms = spark._jvm.java.util.regex.Pattern.compile("\n").split(
        "\n".join(terms)
    )
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
