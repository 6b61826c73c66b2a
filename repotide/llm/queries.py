"""Queries that run each corpus operator with its production settings.

Each takes a Spark session and an input directory containing `documents.parquet` and, for the
classifiers, `labels.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm import (
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    tokens,
)
from repotide.llm.columns import text_or_empty
from repotide.llm.quality_classifier import train_quality
from repotide.llm.secret_examples import generate_synthetic_findings
from repotide.llm.secret_scan import train_scanner
from repotide.llm.tables import read_documents, read_labels
from repotide.llm.toxicity import train_toxicity

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5


def rule_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it is kept."""
    docs = read_documents(spark, input_dir).withColumns(quality_rules.text_metrics())
    rules = quality_rules.standard_rules(
        {name: F.col(name) for name in quality_rules.TEXT_METRICS}
    )
    base_failed = rules["too_few_words"] | rules["repeated_phrases"]
    return quality_rules.apply_rules(docs, rules).select(
        "doc_id", *quality_rules.TEXT_METRICS, base_failed.alias("base_failed"), "kept"
    )


def removed_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and return per-document counts and a digest of the kept bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return repeated_passages.remove_repeated_passages(
        read_documents(spark, input_dir)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, holding 20% of the IDs out of training for evaluation."""
    docs = read_documents(spark, input_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, read_labels(spark, input_dir).filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the locations of secrets in each document and a digest of its redacted text."""
    scanner = train_scanner(generate_synthetic_findings(spark))
    return scanner.scan(read_documents(spark, input_dir), path=F.col("source")).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        "secrets",
        F.sha2("redacted_text", 256).alias("redacted_sha256"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of good quality, per view and combined."""
    docs = read_documents(spark, input_dir)
    scored = train_quality(docs, read_labels(spark, input_dir)).score(docs)
    return scored.select("doc_id", "score", "kept", "content_score", "metadata_score")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_documents(spark, input_dir)
    mixed = mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE
    )
    sampled_words = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles."""
    groups = near_duplicates.near_duplicate_groups(
        read_documents(spark, input_dir), shingle_words=4
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a token ID checksum."""
    pieces = packing.pack_documents(
        read_documents(spark, input_dir), tokens.read_tokenizer(TOKENIZER)
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
