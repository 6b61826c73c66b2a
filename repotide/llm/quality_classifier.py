"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses page metadata. In each round, both score
every unlabelled document and pass their most confident predictions to each other as pseudo-labels.
"""

import functools
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from repotide.concurrency import run_concurrently
from repotide.llm.columns import (
    WORD_PATTERN,
    make_arrow_udf,
    unique_column_name,
    text_or_empty,
)
from repotide.llm.logistic import LogisticModel, fit_logistic
from repotide.llm.quality_views import (
    extract_content_features,
    extract_metadata_features,
)
from repotide.llm.tables import sample_labels, collect_top_rows, written_steps

VIEWS = ("content", "metadata")
_FOLDS = 4
_VIEW_RIDGE = 0.01
_CALIBRATION_RIDGE = 0.3

# Pseudo-labels may raise the loss on the true labels by this fraction, plus log(2), which is the
# loss of a single 50/50 prediction.
_DEGRADATION_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Co-trained quality model.

    If the training data lacks either class, `views` is empty and scores fall back to `prior`.
    """

    prior: float
    views: dict[str, LogisticModel] = field(default_factory=dict)
    blend: LogisticModel | None = None
    pseudo_labels: dict[str, int] = field(default_factory=dict)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `content_score`, `metadata_score`, their combined `score`, and `kept`.

        Scores are probabilities of good quality, and a document is kept if `score >= threshold`.
        Text without words scores 0. A null or missing `source` or `lang` contributes no signal.
        Identical rows get identical scores, and no shuffle is required.
        """
        features_col = unique_column_name(docs, "views")
        scored = docs.withColumn(
            features_col, _extract_view_features(docs)
        ).withColumns(self._scores(F.col(features_col)))
        return scored.withColumn("kept", F.col("score") >= threshold).drop(features_col)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least `threshold`, without adding or replacing columns."""
        return docs.filter(
            self._scores(_extract_view_features(docs))["score"] >= threshold
        )

    def _scores(self, features: Column) -> dict[str, Column]:
        probs = dict.fromkeys(
            ("content_score", "metadata_score", "score"), F.lit(self.prior)
        )
        if self.views:
            log_odds = [self.views[view].log_odds_of(features[view]) for view in VIEWS]
            log_odds.append(self.blend.log_odds_of(F.array(*log_odds)))
            probs = {
                name: 1 / (1 + F.exp(-logit)) for name, logit in zip(probs, log_odds)
            }
        has_words = text_or_empty().rlike(WORD_PATTERN)
        return {
            name: F.when(has_words, prob).otherwise(0.0) for name, prob in probs.items()
        }


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    exchanges: int = 3,
    labels_per_exchange: int = 500,
    confidence: float = 0.9,
) -> QualityModel:
    """Fit a model to at most `max_examples` of the documents in `labels` (`doc_id`, `quality`).

    All other documents form the unlabelled pool. In each of `exchanges` rounds, each view
    pseudo-labels its top `labels_per_exchange` predictions that meet `confidence`, stratified by
    class prior. The other view rejects a class's pseudo-labels if they raise its loss on the true
    labels beyond the tolerance. The views are then calibrated and blended using out-of-fold
    predictions on the labelled examples.
    """
    # Safe to broadcast: the sample has at most `max_examples` rows.
    sampled_labels = F.broadcast(sample_labels(docs, labels, "quality", max_examples))
    features = docs.filter(text_or_empty().rlike(WORD_PATTERN)).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.inline(F.array(_extract_view_features(docs))),
    )
    with written_steps(docs.sparkSession, "quality") as workspace:
        examples = workspace.save(features.join(sampled_labels, "doc_id", "left"))
        labelled = _collect_top_examples(
            examples.filter("label IS NOT NULL").drop("doc_id").distinct(),
            [],
            max_examples,
        )
        n_positive = sum(row.label for row in labelled)
        prior = (n_positive + 1) / (len(labelled) + 2)
        if n_positive in (0, len(labelled)):
            return QualityModel(prior)

        learners = [_ViewLearner(view, labelled) for view in VIEWS]
        quotas = [
            math.ceil(fraction * labels_per_exchange) for fraction in (1 - prior, prior)
        ]
        unlabelled = examples.filter("label IS NULL")
        for _ in range(exchanges):
            _exchange_pseudo_labels(
                learners, unlabelled, quotas, math.log(confidence / (1 - confidence))
            )

    models, oof_log_odds = zip(*(learner.calibrated() for learner in learners))
    blend = fit_logistic(
        np.column_stack(oof_log_odds), learners[0].soft_labels, _CALIBRATION_RIDGE
    )
    pseudo_label_counts = {learner.view: len(learner.taught) for learner in learners}
    return QualityModel(prior, dict(zip(VIEWS, models)), blend, pseudo_label_counts)


def _extract_view_features(docs: DataFrame) -> Column:
    source, language = (
        (F.col(name) if name in docs.columns else F.lit(None)).cast("string")
        for name in ("source", "lang")
    )
    features_udf = make_arrow_udf(
        lambda text, *metadata: (
            extract_content_features(text),
            extract_metadata_features(text, *metadata),
        ),
        "struct<content: array<float>, metadata: array<float>>",
    )
    return features_udf(text_or_empty(), source, language)


def _collect_top_examples(
    rows: DataFrame, order: list[Column], count: int
) -> list[Row]:
    return collect_top_rows(rows, [*order, "text_hash", "label", "metadata"], count)


class _ViewLearner:
    """Learner for one view, trained on true labels and the other view's pseudo-labels (`taught`)."""

    def __init__(self, view: str, labelled: list[Row]):
        self.view = view
        self.taught: dict[int, tuple[list[float], int]] = {}
        self._features = np.array([row[view] for row in labelled])
        self._labels = np.array([row.label for row in labelled])
        n_positive = self._labels.sum()
        # Platt's smoothed targets prevent overconfidence when the classes are perfectly separable.
        self.soft_labels = np.where(
            self._labels, 1 - 1 / (n_positive + 2), 1 / (len(labelled) - n_positive + 2)
        )
        self.model = self.fit()

    def learn(self, pseudo_labels: dict[int, tuple[list[float], int]]) -> None:
        """Refit with new pseudo-labels, rolling back if the loss on true labels rises too much."""
        previous = self.taught
        self.taught = previous | pseudo_labels
        model = self.fit()
        if self._loss(model) <= self._loss(self.model) * (
            1 + _DEGRADATION_TOLERANCE
        ) + math.log(2):
            self.model = model
        else:
            self.taught = previous

    def _loss(self, model: LogisticModel) -> float:
        return np.logaddexp(
            0, model.log_odds(self._features) * (1 - 2 * self._labels)
        ).sum()

    def fit(self, train_mask: np.ndarray | slice = slice(None)) -> LogisticModel:
        features = np.vstack(
            [self._features[train_mask], *(row for row, _ in self.taught.values())]
        )
        labels = np.append(
            self._labels[train_mask], [label for _, label in self.taught.values()]
        )
        return fit_logistic(features, labels, _VIEW_RIDGE)

    def calibrated(self) -> tuple[LogisticModel, np.ndarray]:
        """Return the calibrated classifier and its out-of-fold log odds for the labelled examples."""
        folds = np.arange(len(self._labels)) % _FOLDS
        oof_log_odds = np.zeros((len(folds), 1))
        for fold in range(_FOLDS):
            held_out = folds == fold
            oof_log_odds[held_out, 0] = self.fit(~held_out).log_odds(
                self._features[held_out]
            )
        calibrator = fit_logistic(oof_log_odds, self.soft_labels, _CALIBRATION_RIDGE)
        base_model = self.model
        slope = float(calibrator.weights[0])
        calibrated_model = LogisticModel(
            slope * base_model.weights, slope * base_model.bias + calibrator.bias
        )
        return calibrated_model, calibrator.log_odds(oof_log_odds)


def _exchange_pseudo_labels(
    learners: list[_ViewLearner],
    unlabelled: DataFrame,
    quotas: list[int],
    min_log_odds: float,
) -> None:
    """Pass each view's most confident predictions to the other view as pseudo-labels."""
    targets, tasks = [], []
    for teacher, student in (learners, reversed(learners)):
        log_odds = teacher.model.log_odds_of(F.col(teacher.view))
        seen_hashes = ", ".join(f"{text_hash}L" for text_hash in student.taught)
        candidates = (
            unlabelled.filter(f"text_hash NOT IN ({seen_hashes})")
            if seen_hashes
            else unlabelled
        )
        for label, class_log_odds in enumerate((-log_odds, log_odds)):
            confident = candidates.withColumn("sureness", class_log_odds).filter(
                F.col("sureness") >= min_log_odds
            )
            tasks.append(
                functools.partial(
                    _collect_top_examples,
                    confident,
                    [F.desc("sureness")],
                    quotas[label],
                )
            )
            targets.append((student, label))
    for (student, label), rows in zip(
        targets, run_concurrently(unlabelled.sparkSession, tasks)
    ):
        student.learn({row.text_hash: (row[student.view], label) for row in rows})
