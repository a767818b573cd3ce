"""Jobs that train, apply and explain the churn and satisfaction models.

Unless a job states otherwise, ticket sentiment comes from the manual labels. ``as_of`` is the
reference time for counting a customer's days of inactivity. Each model type is saved separately,
and jobs that apply a model use the random forest unless ``model_name`` selects another.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.times import TimestampLike
from ticketlens.models import attribution, churn, satisfaction
from ticketlens.models.surrogates import fit_local_surrogates
from ticketlens.models.trees import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    TreeModel,
    TreeSettings,
)
from ticketlens.operators.customers import (
    CHURN_DAYS,
    CHURN_FEATURES,
    GIVEN_SENTIMENT,
    PREDICTED_SENTIMENT,
    SATISFACTION_FEATURES,
    customer_profiles,
    with_churn,
    with_satisfaction,
)
from ticketlens.operators.sampling import SEED, TEST_SHARE
from ticketlens.plans.inputs import AS_OF, current_tickets, build_customer_features
from ticketlens.plans.stages import has_stored_sentiment, score_all_tickets
from ticketlens.runtime import run_concurrently
from ticketlens.sources.model_store import ModelStore
from ticketlens.sources.raw import RawTables
from ticketlens.sources.workspace import Workspace


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's features for the churn model."""
    profiles = customer_profiles(current_tickets(spark, data_dir, labelled=True))
    return profiles.select("requester_id", *CHURN_FEATURES)


def churn_target(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Label customers as churned, using ``churn_days`` as the ticket inactivity threshold."""
    profiles = with_churn(
        customer_profiles(current_tickets(spark, data_dir)), as_of, churn_days
    )
    return profiles.select(
        "requester_id", "last_updated_at", "days_since_last", "churn"
    )


def churn_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    churn_days: int = CHURN_DAYS,
    model_type: str = RANDOM_FOREST,
    model_name: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train and save the churn model, and report per-class metrics on the test set."""
    store, customers = _load_store_and_customers(
        spark, data_dir, work_dir, as_of, churn_days
    )
    split = churn.split_customers(customers, test_share, seed)
    model = churn.train(split, TreeSettings.of(model_type, seed))
    store.save(churn.slot(model_name, model_type, churn_days=churn_days), model)
    return churn.evaluate(model, split)


def churn_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike = AS_OF,
    churn_days: int = CHURN_DAYS,
    model_type: str = RANDOM_FOREST,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Measure the churn model's stability with five-fold cross-validation on the training set."""
    customers = build_customer_features(
        current_tickets(spark, data_dir, labelled=True), as_of, churn_days
    )
    split = churn.split_customers(customers, test_share, seed)
    return churn.cross_validate(split, TreeSettings.of(model_type, seed))


def churn_predict(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    churn_days: int = CHURN_DAYS,
    model_name: str | None = None,
) -> DataFrame:
    """Score every customer's churn risk, training the model if none is saved."""
    store, customers = _load_store_and_customers(
        spark, data_dir, work_dir, as_of, churn_days
    )
    model = churn.load_or_train(
        store, customers, churn.slot(model_name, churn_days=churn_days)
    )
    scored = churn.predict(model, customers)
    return scored.select("requester_id", "churn_probability", "churn_prediction")


def churn_boosted(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    churn_days: int = CHURN_DAYS,
    model_type: str = GRADIENT_BOOSTING,
    model_name: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train and save a boosted churn model, and return each customer's score and true label."""
    store, customers = _load_store_and_customers(
        spark, data_dir, work_dir, as_of, churn_days
    )
    split = churn.split_customers(customers, test_share, seed)
    model = churn.train(split, TreeSettings.of(model_type, seed))
    store.save(churn.slot(model_name, model_type, churn_days=churn_days), model)
    split_col = (
        F.when(churn.is_trainable(), split.side).otherwise("unused").alias("split")
    )
    return churn.predict(model, customers).select(
        "requester_id", "churn", split_col, "churn_probability", "churn_prediction"
    )


def high_risk_customers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    threshold: float = churn.HIGH_RISK_THRESHOLD,
    model_name: str | None = None,
) -> DataFrame:
    """List the customers whose churn probability exceeds ``threshold``, with their contact data."""
    store, customers = _load_store_and_customers(spark, data_dir, work_dir, as_of)
    model = churn.load_or_train(store, customers, churn.slot(model_name))
    contacts = RawTables(spark, data_dir).current("contacts")
    return (
        churn.predict(model, customers)
        .filter(F.col("churn_probability") > threshold)
        .join(contacts.withColumnRenamed("id", "requester_id"), "requester_id", "left")
        .select(
            "requester_id",
            "churn_probability",
            "ticket_count",
            "name",
            "email",
            "company_id",
        )
    )


def explanation_sample(
    spark: SparkSession, data_dir: str, *, size: int = attribution.SAMPLE_ROWS
) -> DataFrame:
    """Return the deterministic customer sample used to compute feature importance."""
    return attribution.explanation_sample(
        churn_features(spark, data_dir), CHURN_FEATURES, size
    )


def churn_shapley_values(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    background_rows: int = attribution.BACKGROUND_ROWS,
    orders: int | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Compute per-feature Shapley values for every customer's churn probability.

    The values are exact by default. Set ``orders`` for a cheaper approximation that uses that many
    feature permutations per background customer.
    """
    store, customers = _load_store_and_customers(spark, data_dir, work_dir, as_of)
    model = churn.load_or_train(store, customers, churn.slot(model_name))
    shapley_values = attribution.shapley_values(
        model, customers, customers, background_rows=background_rows, orders=orders
    )
    return shapley_values.withColumnRenamed("score", "churn_probability")


def churn_feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    top_n: int = attribution.TOP_FEATURES,
    background_rows: int = attribution.BACKGROUND_ROWS,
    model_name: str | None = None,
) -> DataFrame:
    """Rank the churn model's features by their mean absolute Shapley value."""
    store, customers = _load_store_and_customers(spark, data_dir, work_dir, as_of)
    model = churn.load_or_train(store, customers, churn.slot(model_name))
    return attribution.feature_importance(
        model, customers, top_n, background_rows=background_rows
    )


def satisfaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's features for the satisfaction model, filling null means with 0."""
    profiles = customer_profiles(current_tickets(spark, data_dir, labelled=True))
    return profiles.select("requester_id", *SATISFACTION_FEATURES).fillna(0)


def satisfaction_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's satisfaction from 0 to 10, the model's regression target."""
    profiles = customer_profiles(current_tickets(spark, data_dir, labelled=True))
    return with_satisfaction(profiles.select("requester_id", "mean_score"))


def satisfaction_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_type: str = RANDOM_FOREST,
    independent_features: bool = False,
    model_name: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train and save the satisfaction model, and report its test and cross-validation error."""
    store, customers = _load_store_and_customers(spark, data_dir, work_dir)
    split = satisfaction.split_customers(customers, test_share, seed)
    features = (
        satisfaction.INDEPENDENT_FEATURES
        if independent_features
        else SATISFACTION_FEATURES
    )
    settings = TreeSettings.of(model_type, seed)
    model, report = satisfaction.train_and_evaluate(split, settings, features)
    spec = satisfaction.slot(
        model_name, model_type, independent_features=independent_features
    )
    store.save(spec, model)
    return report


def satisfaction_predict(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_name: str | None = None,
) -> DataFrame:
    """Predict every customer's satisfaction, training the model if none is saved."""
    store, customers = _load_store_and_customers(spark, data_dir, work_dir)
    model = satisfaction.load_or_train(store, customers, satisfaction.slot(model_name))
    return satisfaction.predict(model, customers).select(
        "requester_id", "satisfaction_score"
    )


def satisfaction_boosted(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_type: str = GRADIENT_BOOSTING,
    model_name: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train and save a boosted satisfaction model, and return each prediction with its target."""
    store, customers = _load_store_and_customers(spark, data_dir, work_dir)
    split = satisfaction.split_customers(customers, test_share, seed)
    model = satisfaction.train(split, TreeSettings.of(model_type, seed))
    store.save(satisfaction.slot(model_name, model_type), model)
    split_col = (
        F.when(satisfaction.is_example(), split.side).otherwise("unused").alias("split")
    )
    return satisfaction.predict(model, with_satisfaction(customers)).select(
        "requester_id", "satisfaction", split_col, "satisfaction_score"
    )


def satisfaction_feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    top_n: int = attribution.TOP_FEATURES,
    background_rows: int = attribution.BACKGROUND_ROWS,
    model_name: str | None = None,
) -> DataFrame:
    """Rank the satisfaction model's features by their mean absolute Shapley value."""
    store, customers = _load_store_and_customers(spark, data_dir, work_dir)
    model = satisfaction.load_or_train(store, customers, satisfaction.slot(model_name))
    return attribution.feature_importance(
        model, customers, top_n, background_rows=background_rows
    )


def customer_local_explanations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    top_n: int = attribution.TOP_FEATURES,
) -> DataFrame:
    """Explain each customer's churn and satisfaction predictions with local linear surrogates."""
    store, customers = _load_store_and_customers(spark, data_dir, work_dir, as_of)
    churn_explanations, satisfaction_explanations = (
        fit_local_surrogates(model, customers, top_n).selectExpr(
            f"'{name}' AS model", "*"
        )
        for name, model in zip(
            (churn.NAME, satisfaction.NAME), _get_customer_models(store, customers)
        )
    )
    return churn_explanations.union(satisfaction_explanations)


def prediction_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Report total, predicted-churn and high-risk customer counts, and mean satisfaction."""
    return _with_customer_predictions(
        *_load_store_and_customers(spark, data_dir, work_dir, as_of)
    ).selectExpr(
        "count(*) AS customers",
        "count_if(churn_prediction = 1) AS predicted_churn",
        f"count_if(churn_probability > {churn.HIGH_RISK_THRESHOLD}) AS high_risk",
        "avg(satisfaction_score) AS mean_satisfaction",
    )


def customer_scores_from_text(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: TimestampLike = AS_OF,
    language: str = "pt",
) -> DataFrame:
    """Score every customer's churn and satisfaction using predicted sentiment.

    Reuses the tickets and models that an analysis run saved in the workspace, and builds any that
    are missing. Manual labels are not required.
    """
    workspace = Workspace(spark, work_dir)
    if not has_stored_sentiment(workspace):
        score_all_tickets(RawTables(spark, data_dir), workspace, language)
    customers = build_customer_features(workspace.warehouse.tickets.read(), as_of)
    scored = _with_customer_predictions(
        workspace.models, customers, PREDICTED_SENTIMENT
    )
    score_cols = ("churn_probability", "churn_prediction", "satisfaction_score")
    return scored.select("requester_id", "ticket_count", *score_cols)


def _load_store_and_customers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    as_of: TimestampLike = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> tuple[ModelStore, DataFrame]:
    tickets = current_tickets(spark, data_dir, labelled=True)
    return Workspace(spark, work_dir).models, build_customer_features(
        tickets, as_of, churn_days
    )


def _get_customer_models(
    store: ModelStore, customers: DataFrame, inputs: str = GIVEN_SENTIMENT
) -> list[TreeModel]:
    model_loaders = [
        partial(task.load_or_train, store, customers, task.slot(inputs=inputs))
        for task in (churn, satisfaction)
    ]
    return run_concurrently(store.spark, *model_loaders)


def _with_customer_predictions(
    store: ModelStore, customers: DataFrame, inputs: str = GIVEN_SENTIMENT
) -> DataFrame:
    churn_model, satisfaction_model = _get_customer_models(store, customers, inputs)
    return satisfaction.predict(
        satisfaction_model, churn.predict(churn_model, customers)
    )
