"""Predict each negotiation's close probability from historical negotiations.

The model is a logistic regression on features known when a negotiation is set. All features are
categorical, so the training rows are aggregated into weighted combinations and the cost of each
training iteration does not depend on the number of negotiations.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.forecasts.landing import get_open_negotiations, forecast_weekly_deals
from funnelkit.functions.columns import is_true, fill_blank, zero_if_null
from funnelkit.functions.dates import on_or_before_day, start_of_day, quarter_start
from funnelkit.funnel.codes import DEFAULT_AS_OF, UNKNOWN
from funnelkit.funnel.kpis import CASES, IS_RENEGOTIATION, IS_RESPONSE
from funnelkit.operators.joins import broadcast_if_small
from funnelkit.operators.records import union_by_name
from funnelkit.session import checkpoint
from funnelkit.sources.store import Store
from funnelkit.sources.tables import Tables

MODEL_FOLDER = "close_probability_model"
SCORE_TABLE = "close_probabilities"
LOSS_TABLE = "close_probability_log_loss"

# L2 penalty from a normal prior (stddev 0.5) on each category's log-odds; shrinks rare ones toward 0.
_PRIOR_PRECISION = 4.0
_NUM_HASH_FEATURES = 1 << 14
_MIN_PROBABILITY = 1e-6
_CODE_COLUMNS = ("grade", "source", "lead_source", "ownership")
_FEATURE_INPUT_COLUMNS = (
    *_CODE_COLUMNS,
    "kind",
    "response_tag",
    "agent_id",
    "company_agent_id",
)


def with_closed_label(negotiations: DataFrame, deals: DataFrame) -> DataFrame:
    """Add a ``closed`` label that is true when the negotiation has a matching row in ``deals``."""
    closed_settings = deals.select("setting_id", F.lit(True).alias("closed")).distinct()
    return negotiations.join(closed_settings, "setting_id", "left").fillna(
        False, "closed"
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit the model on negotiations with a ``closed`` label. The input may be empty."""
    features = _feature_columns()
    combinations = train_df.groupBy(
        *[feature.alias(name) for name, feature in features.items()],
        F.col("closed").cast("long").alias("label"),
    ).agg(F.count("*").alias("weight"))
    # One featureless example per class keeps the fit defined for empty or single-class training data.
    pseudo_examples = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("weight")
    )
    examples = checkpoint(union_by_name([combinations, pseudo_examples]))
    (total_weight,) = examples.agg(F.sum("weight")).first()
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            tol=1e-5,
            probabilityCol="class_probabilities",
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, negotiations: DataFrame) -> DataFrame:
    """Add ``probability``, strictly between 0 and 1."""
    probability = vector_to_array(F.col("class_probabilities"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    scored = model.transform(negotiations.withColumns(_feature_columns()))
    return scored.select(*negotiations.columns, clipped.alias("probability"))


def log_loss(probability_col: str) -> Column:
    """Return an aggregate expression for the mean log loss of a probability against ``closed``."""
    likelihood = F.when(F.col("closed"), F.col(probability_col)).otherwise(
        1 - F.col(probability_col)
    )
    return F.avg(-F.log(likelihood))


def close_probability_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: date = date(2025, 10, 1),
) -> DataFrame:
    """Train on negotiations set before a cutoff date, and score later ones with the saved model.

    ``baseline_probability`` is the smoothed close rate of the negotiation's grade. Model and baseline
    log loss are stored per quarter and overall; the newest negotiations have had little time to close.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    cases = with_closed_label(
        tables["negotiations"].filter(CASES.counts()), tables["deals"]
    )
    # Wrap the grade in an array to make the join key null-safe.
    grade_key = F.array("grade").alias("grade_key")
    cases = checkpoint(
        cases.select(
            "setting_id", "set_at", "closed", grade_key, *_FEATURE_INPUT_COLUMNS
        )
    )
    is_train = F.col("set_at") < start_of_day(train_before)
    train_df = cases.filter(is_train)
    fit(train_df).write().overwrite().save(store.path(MODEL_FOLDER))

    grade_stats = train_df.groupBy("grade_key").agg(
        F.count_if("closed").alias("successes"), F.count("*").alias("trials")
    )
    test_df = cases.filter(~is_train).join(
        broadcast_if_small(grade_stats), "grade_key", "left"
    )
    baseline = (zero_if_null("successes") + 1) / (zero_if_null("trials") + 2)
    scores = store.replace(
        SCORE_TABLE,
        score(PipelineModel.load(store.path(MODEL_FOLDER)), test_df).select(
            "setting_id",
            "closed",
            baseline.alias("baseline_probability"),
            "probability",
            "set_at",
        ),
    )
    losses = scores.rollup(quarter_start("set_at").alias("quarter_start")).agg(
        F.count("*").alias("negotiations"),
        log_loss("probability").alias("model_log_loss"),
        log_loss("baseline_probability").alias("baseline_log_loss"),
    )
    store.replace(LOSS_TABLE, losses)
    return scores.drop("set_at")


def learned_landing_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    settling_days: int = 90,
) -> DataFrame:
    """Compute the landing forecast from predicted close probabilities instead of per-grade rates.

    Training uses only deals closed by ``as_of``, and only negotiations that had ``settling_days``
    to close by then; more recent ones could be mislabeled as failures.
    """
    tables = Tables(spark, data_dir)
    is_mature = CASES.counts() & on_or_before_day(
        "set_at", as_of - timedelta(days=settling_days)
    )
    known_deals = tables["deals"].filter(on_or_before_day("closed_at", as_of))
    model = fit(
        with_closed_label(tables["negotiations"].filter(is_mature), known_deals)
    )
    scored = score(model, get_open_negotiations(tables, as_of))
    return forecast_weekly_deals(
        known_deals, scored.withColumnRenamed("probability", "chance"), as_of
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name.

    ``is_two_sided`` uses the agent IDs, which are more reliable than the manually entered sides flag.
    """
    return {
        **{f"{name}_code": fill_blank(name, UNKNOWN) for name in _CODE_COLUMNS},
        "is_renegotiation": is_true(IS_RENEGOTIATION.holds()),
        "is_response": is_true(IS_RESPONSE["negotiations"].holds()),
        "is_two_sided": F.col("agent_id").isNotNull()
        & F.col("company_agent_id").isNotNull(),
    }
