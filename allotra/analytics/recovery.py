"""Logistic regression models of debt recovery, trained on historical placements."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotra.sources import folders
from allotra.sources.publishing import current_version, next_version
from allotra.staging import broadcast_if_small, stage, union_all

_CATEGORICAL_FEATURES = ("legacy_code", "portfolio", "region")
_NUMERIC_FEATURES = {
    "log_balance": "if(balance_cents > 0, ln(balance_cents / 1e6), 0)",
    # Nearly linear for the first few years and logarithmic after that, to dampen outliers.
    "age": "10 * asinh(coalesce(days_overdue, 0) / 1000)",
    "balance_unknown": "double(balance_cents > 0 IS NOT TRUE)",
    "age_unknown": "double(days_overdue IS NULL)",
}

# Categorical values are free text, so use feature hashing instead of a fixed vocabulary.
_NUM_HASHED_FEATURES = 2**14

# Clip probabilities away from 0 and 1, since neither outcome is ever certain.
_MIN_PROBABILITY = 1e-6


def train_recovery_model(cases: DataFrame, folder: str) -> PipelineModel:
    """Train a recovery probability model on labelled history rows and publish it to ``folder``.

    The only features are the debt's office, portfolio, region, balance and age.
    """
    spark = cases.sparkSession
    # One featureless example per class keeps the fit finite even if the history has only one class.
    prior = spark.range(2).selectExpr("id = 1 AS recovered")
    labelled = union_all([cases.filter("recovered IS NOT NULL"), prior])
    training = stage(
        _with_numeric_features(labelled).select(
            "recovered", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES
        ),
        "training",
    )
    version_path = next_version(spark, folder)
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="hashed",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    _fit_logistic_pipeline(
        training, [hasher], ["hashed", *_NUMERIC_FEATURES], tolerance=1e-5
    ).save(version_path)
    folders.mark_complete(spark, version_path)
    # Reload the model: a newly fitted one references its session and cannot be sent to executors.
    return load_model(spark, folder)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the current model from ``folder`` to score contracts without retraining."""
    version_path = current_version(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"no model has been published in {folder}")
    return PipelineModel.load(version_path)


def with_recovery_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``chance``, the probability that the ``legacy_code`` office recovers each row's debt."""
    scored = model.transform(_with_numeric_features(df))
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return scored.select(*df.columns, clipped.alias("chance"))


def compute_office_scores(history: DataFrame) -> DataFrame:
    """Compute each office's ``cases``, ``recoveries`` and ``effect`` on the log odds of recovery.

    The effect controls for portfolio, balance and age, so an office is not penalized for
    receiving difficult cases. It is centered on the case-weighted mean across offices.
    """
    cases = stage(
        history.dropna(subset=["legacy_code", "portfolio", "days_overdue", "recovered"])
        .filter("balance_cents > 0")
        .distinct()
        .selectExpr(
            "recovered",
            "legacy_code",
            "portfolio",
            "ln(balance_cents / 1e6) AS log_balance",
            "days_overdue / 100 AS age",
        ),
        "cases",
    )
    offices = cases.groupBy("legacy_code").agg(
        F.count("*").alias("cases"), F.count_if("recovered").alias("recoveries")
    )
    if cases.select("recovered").distinct().count() < 2:
        return offices.withColumn("effect", F.lit(0.0))

    categorical_columns = ["legacy_code", "portfolio"]
    indexes = [f"{name}_index" for name in categorical_columns]
    indicators = [f"{name}_indicator" for name in categorical_columns]
    encoders = [
        StringIndexer(
            inputCols=categorical_columns, outputCols=indexes, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=indexes, outputCols=indicators, dropLast=False),
    ]
    model = _fit_logistic_pipeline(
        cases, encoders, [*indicators, "log_balance", "age"], tolerance=1e-10
    )
    indexer = model.stages[0]
    regression = model.stages[-1]
    # The office indicators come first in the feature vector, in index order.
    coefficients = F.lit(regression.coefficients.toArray().tolist())
    scored = broadcast_if_small(
        indexer.transform(
            offices.withColumn("portfolio", F.lit(None).cast("string"))
        ).select(
            *offices.columns,
            coefficients[F.col("legacy_code_index").cast("int")].alias("term"),
        )
    )
    weighted_mean = scored.agg(F.expr("sum(term * cases) / sum(cases)")).scalar()
    return scored.select(
        *offices.columns, (F.col("term") - weighted_mean).alias("effect")
    )


def _with_numeric_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.expr(formula) for name, formula in _NUMERIC_FEATURES.items()}
    )


def _fit_logistic_pipeline(
    df: DataFrame, encoders: Sequence, features: Sequence[str], tolerance: float
) -> PipelineModel:
    """Minimize total log loss plus half the squared L2 norm of the non-intercept coefficients."""
    stages = [
        *encoders,
        VectorAssembler(inputCols=list(features), outputCol="features"),
        # Spark averages the loss, so divide the penalty by the row count.
        LogisticRegression(
            regParam=1 / df.count(), standardization=False, tol=tolerance, maxIter=1_000
        ),
    ]
    return Pipeline(stages=stages).fit(
        df.withColumn("label", F.col("recovered").cast("double"))
    )
