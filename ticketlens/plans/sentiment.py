"""Jobs that train, apply and explain the sentiment model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import clean_text
from ticketlens.models import sentiment
from ticketlens.models.word_attribution import TOP_WORDS, explain_words
from ticketlens.operators.conversations import conversation_outcomes
from ticketlens.operators.preparation import with_cleaned_text
from ticketlens.operators.sampling import SEED, TEST_SHARE
from ticketlens.operators.versions import get_latest_fetch, get_latest_fetch_where
from ticketlens.plans.inputs import current_tickets, load_rated_texts
from ticketlens.plans.stages import score_all_tickets
from ticketlens.runtime import checkpoint
from ticketlens.schemas import (
    DOUBLE,
    LONG,
    STRING,
    build_schema,
    create_small_dataframe,
)
from ticketlens.sources.model_store import ModelSpec
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace

SCORED_MESSAGE_SCHEMA = build_schema(
    id=LONG,
    ticket_id=LONG,
    created_at=STRING,
    cleaned_text=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)


def sentiment_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the texts of rated tickets as positive, neutral or negative by their rating."""
    return sentiment.rated_examples(current_tickets(spark, data_dir, rated=True))


def training_set_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ticket texts by ``satisfaction_rating``, for use when there are no survey responses."""
    tickets = RawTables(spark, data_dir).rows("tickets")
    texts = tickets.select("id", "fetched_at", "description", "satisfaction_rating")
    return sentiment.rated_examples(
        get_latest_fetch_where(texts, F.isnotnull("satisfaction_rating"))
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign the sentiment examples to the training or test set, stratified by label."""
    examples = sentiment_training_set(spark, data_dir).select("id", "label")
    split = sentiment.split_examples(examples, test_share, seed)
    return split.rows.select("id", "label", split.side.alias("split"))


def sentiment_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    language: str = "pt",
    model_name: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train the sentiment model on rated tickets, save it and return its test set metrics."""
    examples = sentiment_training_set(spark, data_dir)
    model_spec = sentiment.slot(model_name, language)
    return _train_and_report(
        examples, Workspace(spark, work_dir), model_spec, language, test_share, seed
    )


def sentiment_train_labelled(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    language: str = "pt",
    model_name: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train the sentiment model on manual labels, save it and return its test set metrics."""
    examples = sentiment.labelled_examples(
        current_tickets(spark, data_dir, labelled=True)
    )
    model_spec = sentiment.slot(model_name, language, sentiment.GIVEN_LABELS)
    return _train_and_report(
        examples, Workspace(spark, work_dir), model_spec, language, test_share, seed
    )


def sentiment_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all rated tickets and return each term's weight for each label."""
    examples = checkpoint(sentiment_training_set(spark, data_dir))
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return create_small_dataframe(spark, [], sentiment.TERM_WEIGHT_SCHEMA)
    return sentiment.fit(examples, label_counts).term_weights(spark)


def sentiment_predict(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    language: str = "pt",
    model_name: str | None = None,
) -> DataFrame:
    """Store every ticket with its predicted sentiment, training the model if none is saved.

    Previously stored tickets keep their existing values, such as an enriched description.
    """
    raw_tables = RawTables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    scored_tickets = score_all_tickets(raw_tables, workspace, language, model_name)
    return scored_tickets.select("id", "sentiment_label", "sentiment_score")


def conversation_analysis_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    language: str = "pt",
    model_name: str | None = None,
) -> DataFrame:
    """Score every customer message and report each ticket's first reply and sentiment change.

    The scored messages overwrite the ``scored_messages`` dataset in the workspace.
    """
    workspace = Workspace(spark, work_dir)
    rated_tickets = current_tickets(spark, data_dir, rated=True)
    model = sentiment.load_or_train(
        workspace.models, rated_tickets, language, model_name
    )
    messages = RawTables(spark, data_dir).rows("ticket_conversations")
    customer_texts = get_latest_fetch_where(messages, F.col("incoming")).select(
        "id", "ticket_id", "created_at", clean_text("body_text").alias("cleaned_text")
    )
    scored = workspace.dataset("scored_messages", SCORED_MESSAGE_SCHEMA).replace(
        model.predict(customer_texts)
    )
    non_incoming = get_latest_fetch(messages).filter("incoming IS NOT TRUE")
    all_messages = scored.withColumn("incoming", F.lit(True)).unionByName(
        non_incoming, allowMissingColumns=True
    )
    return conversation_outcomes(all_messages, current_tickets(spark, data_dir))


def sentiment_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ticket with the fallback model, which needs no ratings."""
    texts = with_cleaned_text(current_tickets(spark, data_dir)).select(
        "id", "cleaned_text"
    )
    return sentiment.train_fallback_model(spark).predict(texts).drop("cleaned_text")


def sentiment_word_explanations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    top_n: int = TOP_WORDS,
    language: str = "pt",
    model_name: str | None = None,
) -> DataFrame:
    """Return the words that contribute most to each ticket's predicted sentiment."""
    model_store = Workspace(spark, work_dir).models
    texts = load_rated_texts(spark, data_dir)
    return explain_words(
        sentiment.load_or_train(model_store, texts, language, model_name), texts, top_n
    )


def _train_and_report(
    examples: DataFrame,
    workspace: Workspace,
    model_spec: ModelSpec,
    language: str,
    test_share: float,
    seed: int,
) -> DataFrame:
    split = sentiment.split_examples(examples, test_share, seed)
    model = sentiment.train(split, language)
    workspace.models.save(model_spec, model)
    return sentiment.evaluate(model, split)
