"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return rows of ``docs`` with every input column preserved, regardless
of its name. Every stage accepts an empty DataFrame.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import exact_dedup, language_id, mixing, near_dedup, packing
from ticketlens.llm.jobs import PACKING_TOKENIZER, SOURCE_WEIGHTS
from ticketlens.llm.tables import read_table
from ticketlens.llm.tokens import get_tokenizer_path
from ticketlens.runtime import get_checkpoint_dir
from ticketlens.sources.commits import CommitFolder
from ticketlens.sources.files import escape_glob


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop texts that match no language.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from
    training but still classified, and duplicate rows get the same result. If no row has a label,
    every text that contains letters is kept.
    """
    return language_id.drop_unidentified(docs, language_id.train_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null ids sort last."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row zero, one or two times.

    A null source is treated as a separate source. Texts without words are dropped.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest, including duplicate rows. Null text yields only an EOS token."""
    return packing.build_packing_manifest(docs, get_tokenizer_path(PACKING_TOKENIZER))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the output of the final stage.

    Each stage is checkpointed as Parquet under ``work_dir`` and read back by the next. Passing
    the directory of an interrupted run resumes it after the last completed stage. ``work_dir``
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    run_dir = work_dir or f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in PIPELINE_STAGES:
        commit_log = CommitFolder(spark, f"{run_dir}/{stage_name}")
        if not commit_log.live():
            commit_log.publish(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(escape_glob(commit_log.live()[-1].path))
    return docs
