"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.columns import make_arrow_udf, unique_column_name, text_or_empty
from repotide.llm.lexicon import learn_lexicons
from repotide.llm.shingles import shingle_set
from repotide.llm.tables import sample_labels, written_steps
from repotide.llm.toxicity_features import ToxicityFeatureExtractor

_FOLDS = 5
_TIE_BREAK_WEIGHT = 1e-3

# Smaller leaves would overfit to label noise.
_MIN_LEAF_EXAMPLES = 10
_MIN_LEAF_FRACTION = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier.

    If the training data lacks either class, `trees` is None and every score is the `prior`.
    """

    prior: float
    features: ToxicityFeatureExtractor | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the document is toxic, based only on its text.

        Requires no shuffle. Identical texts get identical scores, and null or empty text is scored
        as having no matches. Ties introduced by calibration are broken by the raw GBT score.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.prior))
        features_col, raw_col, calibrated_col = (
            unique_column_name(docs, name) for name in ("vector", "raw", "level")
        )
        features = array_to_vector(
            make_arrow_udf(self.features, "array<double>")(text_or_empty())
        )
        scored = _with_raw_score(
            self.trees, docs.withColumn(features_col, features), features_col, raw_col
        )
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
        )
        score = (1 - _TIE_BREAK_WEIGHT) * F.col(
            calibrated_col
        ) + _TIE_BREAK_WEIGHT * F.col(raw_col)
        return (
            calibration.transform(scored)
            .withColumn("score", score)
            .drop(features_col, raw_col, calibrated_col)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_lexicon_size: int = 20_000,
    trees: int = 20,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` of the documents in `labels` (`doc_id`, `toxic`).

    Exact duplicates and most near-duplicates are removed. Features use out-of-fold lexicons to
    avoid target leakage, so they reflect how the lexicon behaves on unseen text. One fifth of the
    examples is held out from GBT training for calibration.
    """
    with written_steps(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.save(
            _build_training_examples(
                docs, sample_labels(docs, labels, "toxic", max_examples)
            )
        )
        num_toxic, num_examples, num_classes = examples.agg(
            F.count_if(F.col("label") == 1),
            F.count("*"),
            F.size(F.collect_set(F.when(F.col("fold") != 0, F.col("label")))),
        ).first()
        prior = num_toxic / max(1, num_examples)
        if num_classes < 2:
            return ToxicityModel(prior)

        lexicons = learn_lexicons(examples, prior, _FOLDS, max_lexicon_size)
        *fold_extractors, extractor = map(ToxicityFeatureExtractor, lexicons)
        features_udf = make_arrow_udf(
            lambda text, fold: fold_extractors[fold](text), "array<double>"
        )
        features_df = examples.withColumn(
            "features", array_to_vector(features_udf("text", "fold"))
        )
        # At most `max_examples` small rows, so one partition is safe. Sorting makes the fit
        # reproducible.
        features_df = workspace.save(
            features_df.drop("text").repartition(1).sortWithinPartitions("family")
        )
        gbt = GBTClassifier(
            maxIter=trees, maxDepth=2, stepSize=0.3, maxBins=128, seed=0
        )
        gbt.setMinInstancesPerNode(_MIN_LEAF_EXAMPLES).setMinWeightFractionPerNode(
            _MIN_LEAF_FRACTION
        )
        gbt_model = gbt.setCheckpointInterval(-1).fit(features_df.filter("fold != 0"))
        calibration = _calibrate(gbt_model, features_df.filter("fold = 0"))
    return ToxicityModel(prior, extractor, gbt_model, calibration)


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Deduplicate labelled texts by `family` (minimum shingle hash and label) and assign folds."""

    def compute_dedup_key(data: bytes, label: int) -> int:
        return int(shingle_set(data, 5)[:1].sum()) >> 2 << 1 | label

    # Safe to broadcast: `sampled_labels` has at most `max_examples` rows.
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    unique_docs = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return (
        unique_docs.filter(F.trim("text") != "")
        .withColumn(
            "family",
            make_arrow_udf(compute_dedup_key, "long")(
                F.col("text").cast("binary"), "label"
            ),
        )
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("family"), F.lit(_FOLDS)))
    )


def _with_raw_score(
    trees: GBTClassificationModel, df: DataFrame, features_col: str, raw_col: str
) -> DataFrame:
    output_params = {
        trees.probabilityCol: raw_col,
        trees.predictionCol: "",
        trees.rawPredictionCol: "",
    }
    scored = trees.transform(df, {trees.featuresCol: features_col} | output_params)
    return scored.withColumn(raw_col, vector_to_array(F.col(raw_col))[1])


def _calibrate(
    trees: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic calibration model on held-out examples.

    Low-weight points on the identity line keep scores near the raw score where data is sparse.
    """
    observed = _with_raw_score(trees, holdout_df, "features", "raw").select(
        "raw", "label", F.lit(1.0)
    )
    grid_value = F.col("id") / 10
    identity_points = holdout_df.sparkSession.range(0, 11, 1, 1).select(
        grid_value, grid_value, F.lit(0.5)
    )
    points = observed.union(identity_points).toDF("raw", "label", "weight")
    return IsotonicRegression(featuresCol="raw", weightCol="weight").fit(points)
