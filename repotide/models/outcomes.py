"""Predict merge probability and lead time for newly opened pull requests.

Both models are linear in the change type parsed from the title, the author type, the weekday of
creation, and target encodings of the repo and the author. The encodings are joined from lookup
tables, so the fitted pipeline has a fixed size regardless of repo and author cardinality.
"""

import json
from datetime import datetime
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.concurrency import run_concurrently
from repotide.functions.names import NO_AUTHOR, is_bot
from repotide.functions.times import HOUR, hour_of_week
from repotide.models.fitting import MAX_ITERATIONS, warn_if_max_iter_reached
from repotide.operators.lead_time import merged
from repotide.operators.turnaround import PR_KEY
from repotide.sources.files import FileSystemClient
from repotide.sources.scratch import Workspace

_TARGET_ENCODED_COLUMNS = ("repo", "author")
_FEATURES = (
    "change_kind",
    "author_kind",
    "weekday",
    *(f"{name}_effect" for name in _TARGET_ENCODED_COLUMNS),
)

# Smoothing weight, in pull requests. Shrinks encodings with few samples towards the global mean.
_PRIOR_WEIGHT = 8
_NUM_HASHED_FEATURES = 2048


class OutcomeModel:
    """A model of one pull request outcome, persisted to a directory.

    The directory holds target encoding statistics per repo and per author, the fitted pipeline, and
    `summary.json`, which is written last. If the labels are constant, it holds only their mean.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystemClient(spark)

    def fit(
        self, train_df: DataFrame, estimator: Estimator, default: float
    ) -> "OutcomeModel":
        """Fit on `label` and save the model. If `train_df` is empty, it predicts `default`."""
        mean, has_variance = train_df.agg(
            F.avg("label"), F.min("label") < F.max("label")
        ).first()
        if has_variance:
            save_tasks = [
                partial(self._save_records, train_df, key)
                for key in _TARGET_ENCODED_COLUMNS
            ]
            run_concurrently(self._spark, save_tasks)
            hasher = FeatureHasher(
                inputCols=list(_FEATURES),
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            )
            with Workspace(self._spark, "outcome-features") as workspace:
                # Use leave-one-out encoding so a row's own label does not leak into its features.
                examples = self._with_features(train_df, mean, own_label=F.col("label"))
                pipeline_model = Pipeline(stages=[hasher, estimator]).fit(
                    workspace.save(examples.select("label", *_FEATURES))
                )
            warn_if_max_iter_reached(pipeline_model.stages[-1])
            pipeline_model.save(f"{self._path}/pipeline")
        summary = {
            "mean": default if mean is None else mean,
            "fitted": bool(has_variance),
        }
        self._files.create_text(f"{self._path}/summary.json", json.dumps(summary))
        return self

    def predict(self, prs: DataFrame) -> DataFrame:
        """Add the saved model's `estimate`, predicted from repo, title, author and creation time."""
        summary = json.loads(self._files.read_text(f"{self._path}/summary.json"))
        if not summary["fitted"]:
            return prs.withColumn("estimate", F.lit(summary["mean"]))
        pipeline_model = PipelineModel.load(f"{self._path}/pipeline")
        scored = pipeline_model.transform(self._with_features(prs, summary["mean"]))
        if "probability" in scored.columns:
            scored = scored.withColumn(
                "prediction", vector_to_array(F.col("probability"))[1]
            )
        return scored.select(*prs.columns, F.col("prediction").alias("estimate"))

    def _save_records(self, train_df: DataFrame, key: str) -> None:
        aggregations = F.count("*").alias("seen"), F.sum("label").alias("total")
        train_df.groupBy(key).agg(*aggregations).write.parquet(
            f"{self._path}/{key}_records"
        )

    def _with_features(
        self, prs: DataFrame, mean: float, own_label: Column | None = None
    ) -> DataFrame:
        count, label_sum = F.col("seen"), F.col("total")
        if own_label is not None:
            count = count - 1
            label_sum = label_sum - own_label
        effect = F.coalesce(
            (label_sum - mean * count) / (count + _PRIOR_WEIGHT), F.lit(0.0)
        )
        for key in _TARGET_ENCODED_COLUMNS:
            reader = self._spark.read.schema(f"{key} string, seen bigint, total double")
            stats = reader.parquet(f"{self._path}/{key}_records")
            prs = prs.join(stats, key, "left").select(
                *prs.columns, effect.alias(f"{key}_effect")
            )
        author_kind = (
            F.when(is_bot("author"), "bot")
            .when(F.col("author") == NO_AUTHOR, "unknown")
            .otherwise("person")
        )
        return prs.withColumns(
            {
                "change_kind": F.lower(F.regexp_extract("title", r"\p{L}+", 0)),
                "author_kind": author_kind,
                "weekday": (hour_of_week("created_at") / 24).cast("int").cast("string"),
            }
        )


def predict_merge(
    prs: DataFrame,
    model_path: str,
    split_at: datetime,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the merge `probability` of each pull request created at or after `split_at`.

    The model is trained on earlier pull requests and saved to the new directory `model_path`.
    """
    prs = prs.withColumn("merged", F.isnotnull("merged_at"))
    is_train = F.col("created_at") < F.lit(split_at)
    model = OutcomeModel(prs.sparkSession, model_path).fit(
        prs.filter(is_train).withColumn("label", F.col("merged").cast("double")),
        LogisticRegression(regParam=0.01, maxIter=max_iterations, tol=1e-4),
        default=0.5,
    )
    return model.predict(prs.filter(~is_train)).select(
        *PR_KEY, "merged", F.col("estimate").alias("probability")
    )


def predict_lead_time(
    prs: DataFrame,
    model_path: str,
    split_at: datetime,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return predicted and actual hours to merge for merged PRs created at or after `split_at`.

    The model is trained on merges before that time and saved to the new directory `model_path`.
    The label is ln(1 + hours) because lead times are long-tailed. Negative lead times are excluded.
    """
    merges = merged(prs).withColumn("actual_hours", F.col("lead_seconds") / HOUR)
    merges = merges.filter(F.col("lead_seconds") >= 0)
    train_df = merges.filter(F.col("merged_at") < F.lit(split_at))
    model = OutcomeModel(prs.sparkSession, model_path).fit(
        train_df.withColumn("label", F.log1p("actual_hours")),
        LinearRegression(
            regParam=0.01, solver="l-bfgs", maxIter=max_iterations, tol=1e-4
        ),
        default=0.0,
    )
    hours = F.expm1(F.greatest("estimate", F.lit(0.0)))
    return model.predict(merges.filter(F.col("created_at") >= F.lit(split_at))).select(
        *PR_KEY, "actual_hours", hours.alias("predicted_hours")
    )
