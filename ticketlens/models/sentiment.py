"""Ticket sentiment classification using multinomial logistic regression on TF-IDF vectors."""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.errors import NotEnoughExamples
from ticketlens.functions.ratings import score_sentiment, text_sentiment
from ticketlens.functions.terms import normalize_for_tokenization, get_stop_words
from ticketlens.functions.text import clean_text
from ticketlens.models.softmax import fit_softmax
from ticketlens.models.term_index import TermClassifier, split_words
from ticketlens.models.tfidf import Vocabulary
from ticketlens.models.training import balanced_weight, classification_report
from ticketlens.operators.preparation import with_cleaned_text
from ticketlens.operators.sampling import SEED, TEST_SHARE, Split, split_rows
from ticketlens.runtime import checkpoint
from ticketlens.schemas import (
    DOUBLE,
    LONG,
    STRING,
    build_schema,
    create_small_dataframe,
)
from ticketlens.sources.files import HadoopFileSystem
from ticketlens.sources.model_store import ModelStore, ModelSpec

log = logging.getLogger(__name__)

NAME = "sentiment"
LABELS = ("positive", "neutral", "negative")
# Supported sources of training labels.
RATINGS, GIVEN_LABELS = "ratings", "given_labels"
# A rated ticket is used as an example only if its text is longer than this.
SHORT_TEXT_LENGTH = 10
TERM_WEIGHT_SCHEMA = build_schema(label=STRING, term=STRING, weight=DOUBLE)

# Training data for the fallback model. A word must appear in two sentences to enter the vocabulary.
FALLBACK_SENTENCES = {
    "positive": (
        "A equipe foi excelente e o conserto ficou perfeito, obrigado",
        "Adorei a entrega rápida, ficou tudo ótimo",
        "Estou satisfeito e recomendo a loja, parabéns à equipe",
        "Obrigado pela troca rápida, adorei o suporte excelente",
        "Parabéns pelo trabalho ótimo e perfeito, saio satisfeito e recomendo",
    ),
    "neutral": (
        "Gostaria de confirmar o prazo do pedido",
        "Segue em anexo a cópia da fatura",
        "Podem informar o prazo e o endereço para retirada",
        "Gostaria de atualizar o endereço do cadastro e receber a fatura",
        "Podem confirmar o cadastro e informar se a cópia segue em anexo",
    ),
    "negative": (
        "O aparelho veio com defeito e não funciona, é um absurdo",
        "Que demora horrível, quero cancelar o contrato",
        "Serviço péssimo, o erro continua e ninguém responde",
        "Produto ruim, o defeito continua e quero cancelar, péssimo",
        "Ninguém corrige o erro, nada funciona, demora absurda e resposta ruim e horrível",
    ),
}


@dataclass(frozen=True)
class SentimentModel:
    """A linear classifier with a vocabulary and per-label term coefficients and intercepts."""

    vocabulary: Vocabulary
    labels: list[str]
    slopes: list[list[float]]
    intercepts: list[float]
    language: str

    def classifier(self) -> TermClassifier:
        """Build the classifier that executors use to score batches of texts."""
        return TermClassifier(
            self.vocabulary.index(), self.labels, self.slopes, self.intercepts
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add ``sentiment_label`` and ``sentiment_score``, predicted from ``cleaned_text``.

        The score is the predicted label's probability, so it measures confidence, not polarity.
        Blank text is ``neutral`` with a score of 0.5. Scoring needs no shuffle and supports
        streaming DataFrames.
        """
        classifier = self.classifier()
        stop_words = get_stop_words(self.language)

        @F.arrow_udf("label string, chance double")
        def predict_batch(batch: pa.Array) -> pa.Array:
            label_indices, probabilities = classifier.classify(
                split_words(batch, stop_words)
            )
            columns = [classifier.labels.take(label_indices), pa.array(probabilities)]
            return pa.StructArray.from_arrays(columns, ["label", "chance"])

        scored = texts.withColumn(
            "_best", predict_batch(normalize_for_tokenization("cleaned_text"))
        )
        is_blank = "coalesce(trim(cleaned_text), '') = ''"
        return scored.withColumns(
            {
                "sentiment_label": F.expr(f"IF({is_blank}, 'neutral', _best.label)"),
                "sentiment_score": F.expr(f"IF({is_blank}, 0.5D, _best.chance)"),
            }
        ).drop("_best")

    def term_weights(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient for each ``label`` and ``term``, including ``(intercept)``."""
        rows = [
            (label, term, weight)
            for label, slopes, intercept in zip(
                self.labels, self.slopes, self.intercepts
            )
            for term, weight in [
                *zip(self.vocabulary.terms, slopes),
                ("(intercept)", intercept),
            ]
        ]
        return create_small_dataframe(spark, rows, TERM_WEIGHT_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model and its vocabulary to a new folder as JSON."""
        HadoopFileSystem(spark).create(
            f"{folder}/model.json", json.dumps(asdict(self)).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model from a folder written by ``save``."""
        saved = json.loads(HadoopFileSystem(spark).read(f"{folder}/model.json"))
        return cls(**saved | {"vocabulary": Vocabulary(**saved["vocabulary"])})


def slot(
    name: str | None = None, language: str = "pt", label_source: str = RATINGS
) -> ModelSpec:
    """Return the spec that identifies a sentiment model in the model store."""
    return ModelSpec(
        NAME, "logistic_regression", label_source, f"{language}_text", name
    )


def rated_examples(tickets: DataFrame) -> DataFrame:
    """Return ``id``, ``cleaned_text`` and ``label`` for rated tickets, excluding short texts.

    The label is derived from ``satisfaction_rating``, which may be a 1 to 5 score or free text.
    """
    is_text = dict(tickets.dtypes)["satisfaction_rating"] == "string"
    label = (text_sentiment if is_text else score_sentiment)("satisfaction_rating")
    rated = tickets.filter("satisfaction_rating IS NOT NULL").withColumn("label", label)
    return _filter_by_text_length(rated, SHORT_TEXT_LENGTH)


def labelled_examples(tickets: DataFrame) -> DataFrame:
    """Return ``id``, ``cleaned_text`` and ``label`` for tickets with text and a valid label."""
    labelled = tickets.withColumnRenamed("sentiment_label", "label").filter(
        f"label IN {LABELS}"
    )
    return _filter_by_text_length(labelled, 0)


def split_examples(
    examples: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Split:
    """Return a stratified train/test split, checkpointing first so text is cleaned only once."""
    return split_rows(
        checkpoint(examples), "id", "label", test_share=test_share, seed=seed
    )


def fit(
    examples: DataFrame, label_counts: Mapping[str, int], language: str = "pt"
) -> SentimentModel:
    """Fit a vocabulary and a classifier on ``examples``, given their row count per label.

    Minimises the class-balanced log loss plus half the sum of the squared term weights.
    """
    labels = sorted(label_counts)
    num_examples = sum(label_counts.values())
    if len(labels) < 2:
        found = f"only {labels[0]!r} ones" if labels else "none"
        raise NotEnoughExamples(
            f"Sentiment needs examples of two labels; there are {found}."
        )

    vocabulary = Vocabulary.fit_texts(examples, num_examples, language)
    index = vocabulary.index()
    stop_words = get_stop_words(language)

    @F.arrow_udf("indices array<int>, factor double")
    def encode_batch(batch: pa.Array) -> pa.Array:
        return index.bags(split_words(batch, stop_words))

    training_df = examples.select(
        encode_batch(normalize_for_tokenization("cleaned_text")).alias("features"),
        F.expr(f"array_position(array{tuple(labels)}, label) - 1 AS target"),
        balanced_weight("label", label_counts).alias("weight"),
    )
    slopes, intercepts = fit_softmax(training_df, len(labels), vocabulary.idf)
    return SentimentModel(
        vocabulary, labels, slopes.tolist(), intercepts.tolist(), language
    )


def train(split: Split, language: str = "pt") -> SentimentModel:
    """Fit a model on the split's training set only."""
    return fit(split.training(), split.training_counts(), language)


def evaluate(model: SentimentModel, split: Split) -> DataFrame:
    """Compute per-label precision, recall and F1 on the split's test set."""
    scored = model.predict(split.held_out())
    return classification_report(scored, "label", "sentiment_label", split.totals)


def train_fallback_model(spark: SparkSession) -> SentimentModel:
    """Train a basic Portuguese model for a help desk that has no ratings yet."""
    pairs = [
        (label, text) for label, texts in FALLBACK_SENTENCES.items() for text in texts
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    sentences = create_small_dataframe(
        spark, rows, build_schema(id=LONG, label=STRING, text=STRING)
    )
    label_counts = {label: len(texts) for label, texts in FALLBACK_SENTENCES.items()}
    return fit(sentences.withColumn("cleaned_text", clean_text("text")), label_counts)


def load_or_train(
    store: ModelStore,
    rated_tickets: DataFrame,
    language: str = "pt",
    name: str | None = None,
) -> SentimentModel:
    """Load the saved model, or train and save one; use the fallback if examples are too few.

    The fallback is not saved, so a later run with ratings trains a real model.
    """
    try:
        return store.load_or_train(
            slot(name, language),
            SentimentModel,
            lambda: train(split_examples(rated_examples(rated_tickets)), language),
        )
    except NotEnoughExamples as exc:
        log.warning("Using the fallback sentiment model. %s", exc)
        return train_fallback_model(store.spark)


def _filter_by_text_length(tickets: DataFrame, length: int) -> DataFrame:
    if "cleaned_text" not in tickets.columns:
        tickets = with_cleaned_text(tickets)
    return tickets.select("id", "cleaned_text", "label").filter(
        f"length(cleaned_text) > {length}"
    )
