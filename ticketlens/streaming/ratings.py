"""Streaming agent metrics from satisfaction ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticketlens.operators.kpis import DETRACTOR_SCORE, PROMOTER_SCORE
from ticketlens.operators.ratings import ANSWER_ORDER, get_latest_answers
from ticketlens.operators.skew import narrowed_to
from ticketlens.runtime import cached
from ticketlens.schemas import DOUBLE, TIMESTAMP, INT, LONG, build_schema
from ticketlens.sources.datasets import Dataset, KeyedDataset
from ticketlens.streaming.sinks import write_batches_idempotently

LATEST_RATING_SCHEMA = build_schema(
    ticket_id=LONG, rating_id=LONG, created_at=TIMESTAMP, agent_id=LONG, score=INT
)
_ADDITIVE_COLUMNS = ("responses", "promoters", "detractors", "score_sum")
AGENT_METRICS_SCHEMA = build_schema(
    agent_id=LONG, **dict.fromkeys(_ADDITIVE_COLUMNS, LONG), csat=DOUBLE, nps=DOUBLE
)


def track_agent_ratings(
    ratings: DataFrame, latest_ratings: KeyedDataset, metrics: Dataset
) -> DataStreamWriter:
    """Maintain CSAT and NPS per agent in ``metrics``, using only each ticket's latest rating.

    Streaming aggregations do not support retractions, so each batch adds the new latest ratings
    and subtracts those they supersede. Metrics are committed before ratings, so a batch replayed
    after a failure between the two commits still finds the ratings it has to replace.
    """
    metrics.create_if_missing()

    def process_batch(batch: DataFrame, tag: str) -> None:
        existing = narrowed_to(latest_ratings.read(), batch, "ticket_id")
        with cached(
            _get_rating_changes(get_latest_answers(batch), existing)
        ) as changes:
            if not metrics.commits.has(tag):
                metrics.replace(_apply_rating_changes(metrics.read(), changes), tag)
            latest_ratings.upsert(changes.select("new.*"), tag)

    return write_batches_idempotently(ratings, latest_ratings, process_batch)


def _get_rating_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each ticket's ``new`` latest rating with the ``old`` one it supersedes, if any."""

    def to_structs(ratings: DataFrame, name: str) -> DataFrame:
        rating = F.struct(*LATEST_RATING_SCHEMA.names)
        recency = F.struct(*ANSWER_ORDER)
        return ratings.select(
            "ticket_id", rating.alias(name), recency.alias(f"{name}_recency")
        )

    joined = to_structs(incoming, "new").join(
        to_structs(existing, "old"), "ticket_id", "left"
    )
    return joined.filter("old IS NULL OR new_recency > old_recency").select(
        "new", "old"
    )


def _apply_rating_changes(metrics: DataFrame, changes: DataFrame) -> DataFrame:
    signed_ratings = changes.selectExpr("stack(2, 1L, new, -1L, old) AS (sign, answer)")
    deltas = signed_ratings.filter("answer.score IS NOT NULL").selectExpr(
        "answer.agent_id",
        "sign AS responses",
        f"IF(answer.score >= {PROMOTER_SCORE}, sign, 0) AS promoters",
        f"IF(answer.score <= {DETRACTOR_SCORE}, sign, 0) AS detractors",
        "sign * answer.score AS score_sum",
    )
    return (
        deltas.unionByName(metrics.select("agent_id", *_ADDITIVE_COLUMNS))
        .groupBy("agent_id")
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_COLUMNS])
        .filter("responses > 0")
        .selectExpr(
            "*",
            "score_sum / responses AS csat",
            "100 * (promoters - detractors) / responses AS nps",
        )
    )
