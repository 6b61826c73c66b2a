"""Data quality checks on stored tables: constraint violations and rows that silently skew reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.names import NO_AUTHOR
from repotide.functions.times import FIRST_SUNDAY, WEEK
from repotide.operators.combine import sum_by_keys, union_by_name
from repotide.operators.turnaround import PR_KEY
from repotide.schemas import REVIEWS, Table


def find_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per violated not-null or unique key constraint, with the violation count."""
    null_rules = {f"{column} is null": F.isnull(column) for column in table.required}
    per_key = df.groupBy(*table.key).agg(
        (F.count("*") - 1 if table.key else F.lit(0)).alias("key repeats"),
        *(F.count_if(condition).alias(rule) for rule, condition in null_rules.items()),
    )
    return (
        sum_by_keys([], per_key.drop(*table.key))
        .unpivot(
            F.lit(table.name).alias("table"),
            ["key repeats", *null_rules],
            "rule",
            "rows",
        )
        .filter(F.col("rows") > 0)
    )


def _flag_issues(df: DataFrame, **issues: Column) -> DataFrame:
    return df.select(
        "repo", *(flag.cast("bigint").alias(name) for name, flag in issues.items())
    )


def count_quality_issues(
    prs: DataFrame, commits: DataFrame, reviews: DataFrame, stats: DataFrame
) -> DataFrame:
    """Count the `affected` rows per repo and `issue`. Reviews are deduplicated first."""
    distinct_reviews = reviews.distinct().withColumnRenamed("pr_number", "number")
    per_pull_request = (
        distinct_reviews.join(prs, PR_KEY, "left")
        .groupBy(*PR_KEY, "review_count")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.isnull("submitted_at")).alias("undated"),
            F.count_if(F.col("submitted_at") < F.col("created_at")).alias("early"),
        )
    )
    # To avoid a second join, flag every pull request as if it had no reviews. For those with
    # reviews, subtract that baseline flag and add the actual mismatch flag.
    expected_count = F.col("review_count")
    baseline_mismatch = (expected_count != 0).cast("int")
    counts = sum_by_keys(
        ["repo"],
        _flag_issues(
            per_pull_request,
            orphan_review=F.when(expected_count.isNull(), F.col("reviews")),
            undated_review=F.col("undated"),
            review_before_creation=F.col("early"),
            review_count_mismatch=(expected_count != F.col("reviews")).cast("int")
            - baseline_mismatch,
        ),
        _flag_issues(
            prs,
            review_count_mismatch=baseline_mismatch,
            merged_before_creation=F.col("merged_at") < F.col("created_at"),
            unknown_author=F.col("author") == NO_AUTHOR,
        ),
        _flag_issues(
            commits,
            empty_commit_author=F.col("author") == NO_AUTHOR,
            unset_commit_clock=F.unix_seconds("committed_at") <= 0,
        ),
        _flag_issues(
            stats, misaligned_week=F.pmod("week_ts", F.lit(WEEK)) != FIRST_SUNDAY
        ),
    )
    return counts.unpivot("repo", None, "issue", "affected").filter(
        F.col("affected") > 0
    )


def count_review_copies(reviews: DataFrame) -> DataFrame:
    """Return each distinct review with its occurrence count in `copies`."""
    return reviews.groupBy(*REVIEWS.columns).agg(F.count("*").alias("copies"))


def review_inflation(copy_counts: DataFrame, compacted_reviews: DataFrame) -> DataFrame:
    """Compare review counts per repo before (from `count_review_copies`) and after compaction."""
    return (
        union_by_name(
            copy_counts.select("repo", "copies"),
            compacted_reviews.select("repo", F.lit(1).alias("left")),
        )
        .groupBy("repo")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.count("left").alias("rows_after"),
            F.count_if(F.col("copies") > 1).alias("repeated_reviews"),
            F.max("copies").alias("max_copies"),
        )
        .withColumn("inflation", F.col("rows_before") / F.col("rows_after"))
    )
