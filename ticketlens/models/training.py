"""Shared training utilities: class weights and evaluation metrics."""

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping
from statistics import fmean, pstdev

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ticketlens.schemas import DOUBLE, LONG, build_schema, create_small_dataframe


def balanced_weight(label_col: str, label_counts: Mapping[Hashable, int]) -> Column:
    """Return sample weights that give every class equal total weight and sum to the row count."""
    class_total = sum(label_counts.values()) / len(label_counts)
    when_clauses = " ".join(
        f"WHEN {label!r} THEN {class_total / n:.17e}"
        for label, n in label_counts.items()
    )
    return F.expr(f"CASE {label_col} {when_clauses} END")


def classification_report(
    scored: DataFrame,
    label_col: str,
    prediction_col: str,
    label_counts: Mapping[Hashable, int],
) -> DataFrame:
    """Compute support, precision, recall and F1 per class, plus overall accuracy.

    Returns one row per class in ``label_counts``. Metrics with a zero denominator are 0.
    """
    support = Counter()
    predicted = Counter()
    correct = Counter()
    for true_label, predicted_label, count in (
        scored.groupBy(label_col, prediction_col).count().collect()
    ):
        support[true_label] += count
        predicted[predicted_label] += count
        if true_label == predicted_label:
            correct[true_label] += count

    rows = [
        (
            label,
            total,
            support[label],
            predicted[label],
            correct[label],
            _safe_divide(correct[label], predicted[label]),
            _safe_divide(correct[label], support[label]),
            _safe_divide(2 * correct[label], predicted[label] + support[label]),
            _safe_divide(correct.total(), support.total()),
        )
        for label, total in label_counts.items()
    ]
    schema = build_schema(
        **{label_col: scored.schema[label_col].dataType},
        **dict.fromkeys(["examples", "support", "predicted", "correct"], LONG),
        **dict.fromkeys(["precision", "recall", "f1", "accuracy"], DOUBLE),
    )
    return create_small_dataframe(scored.sparkSession, rows, schema)


def area_under_roc(scored: DataFrame, label_col: str, score_col: str) -> float:
    """Compute the exact ROC AUC, counting ties as half. Both classes must be present."""
    evaluator = BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=score_col, numBins=0
    )
    return evaluator.evaluate(scored)


def regression_errors(scored: DataFrame, label_col: str, prediction_col: str) -> Row:
    """Compute ``mse``, ``mae`` and ``r2``; ``r2`` is null if the labels are constant."""
    mse = f"avg(pow({prediction_col} - {label_col}, 2))"
    return scored.selectExpr(
        f"{mse} AS mse",
        f"avg(abs({prediction_col} - {label_col})) AS mae",
        f"IF(min({label_col}) < max({label_col}), 1 - {mse} / var_pop({label_col}), NULL) AS r2",
    ).first()


def mean_and_std(scores: Iterable[float | None]) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of the fold scores, ignoring ``None``."""
    valid_scores = [score for score in scores if score is not None]
    return (fmean(valid_scores), pstdev(valid_scores)) if valid_scores else (None, None)


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
