"""Secret scanning: broad regexes find candidates, and a random forest filters false positives.

The fitted forest is compiled to one SQL expression, so a scan is a single pass over the text using
built-in functions, with no Python UDFs or shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.columns import unique_column_name, text_or_empty
from repotide.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    DICTIONARY,
    candidate_features,
    find_candidates,
)

MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanner:
    """Detect and redact secrets using a random forest compiled to SQL.

    `vote` is a SQL expression over a feature array `x` that returns the fraction of trees
    predicting a secret.
    """

    vote: str
    dictionary: Sequence[str]

    def scan(
        self, docs: DataFrame, path: Column | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Add the `n_candidates`, `secrets` and `redacted_text` columns.

        `secrets` is an array of `struct<start, length, score>` for candidates scoring at least
        `threshold`, with zero-based offsets and lengths in code points. These are replaced with
        `MASK` in `redacted_text`. Text without secrets is unchanged, even if null or empty. `path`
        is the document's source path and provides no signal if null. Results are deterministic.
        """
        path = (F.lit(None) if path is None else path).cast("string")
        candidates_col = unique_column_name(docs, "found")
        scores_col = unique_column_name(docs, "scores")
        features = F.transform(
            candidates_col, lambda x: candidate_features(x, path, self.dictionary)
        )

        def build_finding(candidate: Column, score: Column) -> Column:
            length = F.length(candidate["value"]).cast("long")
            fields = (
                candidate["start"].alias("start"),
                length.alias("length"),
                score.alias("score"),
            )
            return F.when(score >= threshold, F.struct(*fields))

        def mask_if_secret(candidate: Column, score: Column) -> Column:
            return F.when(score >= threshold, MASK).otherwise(candidate["value"])

        segments = F.zip_with(
            F.split("text", CANDIDATE_PATTERN),
            F.zip_with(candidates_col, scores_col, mask_if_secret),
            lambda gap, value: F.concat_ws("", gap, value),
        )
        redacted = F.when(
            F.array_max(scores_col) >= threshold, F.array_join(segments, "")
        )
        output_columns = {
            "n_candidates": F.size(candidates_col).cast("long"),
            "secrets": F.array_compact(
                F.zip_with(candidates_col, scores_col, build_finding)
            ),
            "redacted_text": redacted.otherwise(F.col("text")),
        }
        return (
            docs.withColumn(candidates_col, find_candidates(text_or_empty()))
            .withColumn(scores_col, features)
            .withColumn(
                scores_col, F.expr(f"transform({scores_col}, x -> {self.vote})")
            )
            .withColumns(output_columns)
            .drop(candidates_col, scores_col)
        )


def train_scanner(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = 50_000,
    num_trees: int = 21,
    max_depth: int = 8,
) -> SecretScanner:
    """Fit a random forest on at most `max_examples` labelled findings, sampled by hash.

    `findings` must match `secret_examples.FINDINGS_SCHEMA`; unlabelled rows are ignored. With no
    labelled rows, there are no known false positives, so every candidate is treated as a secret.
    """
    candidate = F.struct("value", "before", "after")
    features = array_to_vector(candidate_features(candidate, F.col("path"), dictionary))
    examples = (
        findings.filter(F.col("is_secret").isNotNull())
        .orderBy(F.xxhash64(candidate, "path", "is_secret"))
        .limit(max_examples)
        .select(
            features.alias("features"), F.col("is_secret").cast("double").alias("label")
        )
        .persist()
    )
    try:
        if examples.isEmpty():
            return SecretScanner("1D", dictionary)
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=0
        )
        forest = (
            classifier.setFeatureSubsetStrategy("0.4")
            .setMinInstancesPerNode(2)
            .fit(examples)
        )
    finally:
        examples.unpersist()
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    )
    return SecretScanner(f"({' + '.join(tree_exprs)}) / {num_trees}", dictionary)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's `toDebugString` lines (`If`, `Else`, `Predict`) to nested SQL `if` calls."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.split()[1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
