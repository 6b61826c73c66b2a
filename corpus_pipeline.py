"""Turn raw documents into training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and
`labels.parquet`. All stages except the last preserve the input columns, regardless of their names,
and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm import mixing, near_duplicates, packing, tokens
from repotide.llm.quality_classifier import train_quality
from repotide.llm.queries import BUDGET_SHARE, SOURCE_WEIGHTS, TOKENIZER
from repotide.llm.secret_examples import generate_synthetic_findings
from repotide.llm.secret_scan import train_scanner
from repotide.llm.tables import read_documents, read_labels, written_steps
from repotide.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return train_quality(docs, read_labels(spark, sf_dir)).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per group of near, exact or full-row duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` for the affected rows. No rows are dropped."""
    scanned = train_scanner(generate_synthetic_findings(spark)).scan(
        _with_original_row(docs), path=F.col("source")
    )
    redacted = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withField("n_chars", _length_after_redaction())
    return scanned.select(redacted.alias("row")).select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the target source mix, preserving ids and dropping rows with no words."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(_with_original_row(docs), weights, BUDGET_SHARE)
    return mixing.explode_epochs(mixed).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeats, into token id chunks with their sequence positions."""
    return packing.pack_documents(docs, tokens.read_tokenizer(TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in `sf_dir`, materializing each stage's output."""
    *preprocessing_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with written_steps(spark, "corpus") as workspace:
        for _, stage in preprocessing_stages:
            docs = workspace.save(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in `row` to avoid column collisions."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def _length_after_redaction() -> Column:
    has_secrets = F.size("secrets") > 0
    return F.when(has_secrets, F.length("redacted_text")).otherwise(
        F.col("row.n_chars")
    )
