"""Semi-supervised quality classifier based on co-training (Blum and Mitchell, COLT 1998).

One logistic model uses content features and the other uses page metadata. In each round, both score
every unlabelled document on the cluster, and each view's most confident predictions become
pseudo-labels for the other. A refitted view is accepted only if it does no worse on the true
labels, so a weak view cannot degrade a strong one. Fitting needs only the bounded training set.
The final score combines the two calibrated views as independent evidence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.llm.columns import PassthroughColumns
from allotra.llm.quality_views import (
    CONTENT_SLICE,
    METADATA_SLICE,
    features,
    decode_feature_matrix,
    get_view_inputs,
)
from allotra.staging import eager_shuffle_cleanup, stage, temporary_stages, union_all

_VIEWS = {"content": CONTENT_SLICE, "metadata": METADATA_SLICE}
_LOG_ODDS_SCHEMA = "content double, metadata double"

# Each view is fitted once per fold and calibrated on its out-of-fold predictions.
_NUM_FOLDS = 3

# Increase in a view's total out-of-fold log-loss from pseudo-labels that is tolerated as noise.
_LOSS_TOLERANCE = 1.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training.

    At most ``max_labelled`` labelled documents are used, sampled by hash. In each of the
    ``exchanges`` rounds, a view may emit ``labels_per_exchange`` more pseudo-labels than in the
    previous one, stratified by the class prior and with a probability of at least ``confidence``.
    These limits alone determine the memory needed for fitting. ``content_ridge`` and
    ``metadata_ridge`` are the L2 regularization strengths.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 10_000
    exchanges: int = 3
    labels_per_exchange: int = 500
    confidence: float = 0.95
    pseudo_label_weight: float = 0.25
    content_ridge: float = 0.01
    metadata_ridge: float = 3.0


class ViewModel(NamedTuple):
    """Linear model mapping one view's features to calibrated log-odds of good quality."""

    weights: np.ndarray
    bias: float = 0.0
    pseudo_labels: int = 0
    unseen_loss: float = 0.0


@dataclass(frozen=True)
class QualityModel:
    """The trained per-view models and the prior log-odds of good quality."""

    views: dict[str, ViewModel]
    prior: float
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``content_score``, ``metadata_score``, ``quality_score`` and a ``kept`` flag.

        Scores are probabilities, and ``kept`` is true if the combined score is at least
        ``threshold``. Null text is treated as empty, and null metadata as a separate category.
        No shuffle is required.
        """

        @F.arrow_udf(_LOG_ODDS_SCHEMA)
        def predict_udf(texts: pa.Array, tags: pa.Array) -> pa.Array:
            return self.log_odds(features(texts, tags))

        passthrough = PassthroughColumns(docs, "text", *map(str.lower, self.metadata))
        # Mark the UDF nondeterministic so filtering on its output does not evaluate it twice.
        log_odds = predict_udf.asNondeterministic()(
            *get_view_inputs(passthrough.table, self.metadata)
        )
        content_log_odds = F.col("_odds.content")
        metadata_log_odds = F.col("_odds.metadata")
        combined_score = _sigmoid_column(
            content_log_odds + metadata_log_odds - self.prior
        )
        return passthrough.restore(
            passthrough.table.withColumn("_odds", log_odds),
            content_score=_sigmoid_column(content_log_odds),
            metadata_score=_sigmoid_column(metadata_log_odds),
            quality_score=combined_score,
            kept=combined_score >= threshold,
        )

    def log_odds(self, encoded_features: pa.Array) -> pa.Array:
        """Compute each view's log-odds from encoded features."""
        feature_matrix = decode_feature_matrix(encoded_features)
        view_log_odds = [
            np.einsum("ij,j->i", feature_matrix[:, _VIEWS[name]], view.weights)
            + view.bias
            for name, view in self.views.items()
        ]
        return pa.StructArray.from_arrays(view_log_odds, list(self.views))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on all ``docs``, given ``labels`` (``doc_id``, ``quality`` 0 or 1) for a subset.

    Documents whose labels are null, invalid or conflicting are treated as unlabelled. If either
    class has no labels, training is skipped and the model scores every document 0.5.
    """
    spark = docs.sparkSession
    with temporary_stages(spark), eager_shuffle_cleanup(spark):
        features_udf = F.arrow_udf(features, "binary")
        features_df = stage(
            docs.select(
                "doc_id",
                features_udf(*get_view_inputs(docs, config.metadata)).alias("features"),
            ).withColumn("row", F.xxhash64("doc_id", "features")),
            "quality-features",
        )
        valid_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .filter("label IN (0, 1)")
        )
        row_labels = stage(
            features_df.join(valid_labels, "doc_id").select("row", "label").distinct(),
            "labelled",
        )
        labelled = _collect_features(
            features_df, row_labels.orderBy("row").limit(config.max_labelled)
        )
        if len(labelled["label"].unique()) < 2:
            untrained_views = {
                name: ViewModel(np.zeros(view_slice.stop - view_slice.start))
                for name, view_slice in _VIEWS.items()
            }
            return QualityModel(untrained_views, 0.0, config.metadata)

        true_labels = labelled["label"].to_numpy()
        prior = float(np.log(true_labels.sum() / (1 - true_labels).sum()))
        views = {
            name: _fit_view_model(name, labelled, labelled[:0], config)
            for name in _VIEWS
        }
        for round_num in range(1, config.exchanges + 1):
            scores = _predict_log_odds(
                features_df, QualityModel(views, prior, config.metadata)
            )
            unlabelled = stage(
                scores.join(row_labels, "row", "left_anti"), "quality-scores"
            )
            pseudo_labelled = _collect_features(
                features_df, _select_pseudo_labels(unlabelled, round_num, prior, config)
            )
            for name in _VIEWS:
                refitted_view = _fit_view_model(
                    name,
                    labelled,
                    pseudo_labelled.filter(pc.field("teacher") != name),
                    config,
                )
                if (
                    refitted_view.unseen_loss
                    <= views[name].unseen_loss + _LOSS_TOLERANCE
                ):
                    views = views | {name: refitted_view}
        return QualityModel(views, prior, config.metadata)


def _predict_log_odds(features_df: DataFrame, model: QualityModel) -> DataFrame:
    predict_udf = F.arrow_udf(
        lambda encoded_features: model.log_odds(encoded_features), _LOG_ODDS_SCHEMA
    )
    return features_df.select("row", predict_udf("features").alias("odds")).select(
        "row", "odds.*"
    )


def _sigmoid_column(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _collect_features(features_df: DataFrame, selected_rows: DataFrame) -> pa.Table:
    """Collect the features of a bounded set of rows to the driver, in deterministic order."""
    selected_features = (
        features_df.select("row", "features")
        .join(F.broadcast(selected_rows), "row")
        .distinct()
    )
    return selected_features.toArrow().sort_by(
        [(name, "ascending") for name in selected_rows.columns]
    )


def _select_pseudo_labels(
    scores: DataFrame, round_num: int, prior: float, config: CoTrainingConfig
) -> DataFrame:
    """Return each view's most confident predictions as (``row``, ``label``, ``teacher``)."""
    max_labels = round_num * config.labels_per_exchange
    min_log_odds = float(np.log(config.confidence / (1 - config.confidence)))
    return union_all(
        scores.filter(sign * F.col(view) >= min_log_odds)
        .orderBy(-sign * F.col(view), "row")
        .limit(int(np.ceil(max_labels * _sigmoid(sign * prior))))
        .select("row", F.lit(label).alias("label"), F.lit(view).alias("teacher"))
        for view in _VIEWS
        for label, sign in ((1.0, 1), (0.0, -1))
    )


def _fit_view_model(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, config: CoTrainingConfig
) -> ViewModel:
    """Fit one model per fold, each using all pseudo-labels, and return their calibrated average."""
    training_data = pa.concat_tables(
        [labelled, pseudo_labelled], promote_options="default"
    )
    inputs = decode_feature_matrix(training_data["features"].combine_chunks())[
        :, _VIEWS[view]
    ]
    targets = training_data["label"].to_numpy()
    is_labelled = np.arange(len(training_data)) < len(labelled)
    sample_weights = np.where(is_labelled, 1.0, config.pseudo_label_weight)
    # Stratify the folds by assigning the rows of each class round-robin.
    rank_in_class = np.where(targets == 1, np.cumsum(targets), np.cumsum(1 - targets))
    folds = np.where(is_labelled, rank_in_class % _NUM_FOLDS, -1)
    l2_penalty = config.content_ridge if view == "content" else config.metadata_ridge

    fold_params = []
    oof_log_odds = np.zeros(len(training_data))
    for train_mask in (folds != fold for fold in range(_NUM_FOLDS)):
        weights, bias = _fit_logistic_regression(
            inputs[train_mask],
            targets[train_mask],
            sample_weights[train_mask],
            l2_penalty,
        )
        oof_log_odds[~train_mask] = inputs[~train_mask] @ weights + bias
        fold_params.append(np.append(weights, bias))

    # Fit Platt scaling as a correction to the raw log-odds, so it stays small with few labels.
    raw_log_odds = oof_log_odds[is_labelled]
    true_labels = targets[is_labelled]
    (scale_delta,), shift = _fit_logistic_regression(
        raw_log_odds[:, None], true_labels, 1.0, 1.0, offset=raw_log_odds
    )
    scale = max(1 + scale_delta, 0.0)
    *weights, bias = scale * np.mean(fold_params, axis=0)
    loss = _log_loss(scale * raw_log_odds + shift, true_labels).sum()
    return ViewModel(
        np.array(weights), float(bias + shift), len(pseudo_labelled), float(loss)
    )


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds) - targets * log_odds


def _fit_logistic_regression(
    inputs, targets, sample_weights, l2_penalty: float, offset=0.0
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression by damped Newton steps; return (weights, bias)."""
    design_matrix = np.column_stack([inputs, np.ones(len(inputs))])
    weights = np.zeros(design_matrix.shape[1])

    def compute_loss(params: np.ndarray) -> float:
        weighted_losses = sample_weights * _log_loss(
            design_matrix @ params + offset, targets
        )
        return weighted_losses.sum() + l2_penalty * params @ params / 2

    for _ in range(50):
        probs = _sigmoid(design_matrix @ weights + offset)
        gradient = (
            design_matrix.T @ (sample_weights * (probs - targets))
            + l2_penalty * weights
        )
        weighted_design = np.multiply(
            design_matrix,
            np.sqrt(sample_weights * probs * (1 - probs))[:, None],
            dtype="f4",
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + l2_penalty * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < 1e-3:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights[:-1], weights[-1]
