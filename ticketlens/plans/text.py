"""Jobs that mask, clean and index free text."""

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions import text
from ticketlens.models import tfidf
from ticketlens.models.sentiment import rated_examples
from ticketlens.operators import privacy
from ticketlens.operators.enrichment import enrich
from ticketlens.operators.preparation import extract_readable_text, with_cleaned_text
from ticketlens.plans.inputs import current_tickets, load_rated_texts
from ticketlens.runtime import checkpoint
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask e-mail addresses and phone, tax and card numbers in ticket descriptions."""
    masked_text = text.mask_pii("description").alias("masked_text")
    return current_tickets(spark, data_dir).select("id", masked_text)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and normalise ticket descriptions for use as model input."""
    return with_cleaned_text(current_tickets(spark, data_dir)).select(
        "id", "cleaned_text"
    )


def clean_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract human-readable ticket text, preferring plain text and keeping words intact."""
    raw = RawTables(spark, data_dir)
    return extract_readable_text(
        enrich(raw.current("tickets"), raw.current("ticket_details"), includes=())
    )


def mask_conversations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a copy of all messages with PII masked and the raw bodies dropped."""
    masked_df = privacy.mask_messages(
        RawTables(spark, data_dir).current("ticket_conversations")
    )
    published_df = (
        Workspace(spark, work_dir)
        .dataset("masked_messages", masked_df.schema)
        .replace(masked_df)
    )
    return published_df.select("id", "ticket_id", "masked_text", "replacements")


def pii_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PII matches found by masking, by type and free-text field."""
    raw = RawTables(spark, data_dir)
    return (
        privacy.audit_pii(raw.current("tickets"), "subject", "description")
        .union(privacy.audit_pii(raw.current("ticket_conversations"), "body_text"))
        .union(privacy.audit_pii(raw.current("satisfaction_ratings"), "feedback"))
    )


def ticket_terms(
    spark: SparkSession, data_dir: str, *, language: str = "pt"
) -> DataFrame:
    """Count the unigrams and bigrams in each ticket."""
    return tfidf.count_terms(tfidf.with_terms(clean_text(spark, data_dir), language))


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, *, max_terms: int = tfidf.MAX_TERMS
) -> DataFrame:
    """Build the sentiment model's vocabulary, with frequencies, from the rated tickets."""
    examples_df = checkpoint(
        rated_examples(current_tickets(spark, data_dir, rated=True))
    )
    return tfidf.build_vocabulary(
        tfidf.with_terms(examples_df), examples_df.count(), max_terms
    )


def tfidf_weights(
    spark: SparkSession, data_dir: str, *, max_terms: int = tfidf.MAX_TERMS
) -> DataFrame:
    """Compute each ticket's unit-length TF-IDF vector with a vocabulary fitted on rated tickets."""
    texts_df = load_rated_texts(spark, data_dir)
    examples_df = rated_examples(texts_df)
    vocabulary = tfidf.Vocabulary.fit(
        tfidf.with_terms(examples_df), examples_df.count(), max_terms
    )
    return vocabulary.weights(tfidf.with_terms(texts_df))
