"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Only sizes and sampling keys are shuffled. The resulting plan has one row per source and determines
how many times each document is sampled, so text is never shuffled. Only built-in Spark functions
are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.llm.columns import (
    WORD_PATTERN,
    left_join_lookup,
    count_matches,
    row_key,
    text_or_empty,
)
from repotide.llm.tables import written_steps
from repotide.operators.combine import union_by_name
from repotide.operators.ordering import number_rows
from repotide.sources.scratch import Workspace, materialize

_LEAST_QUALITY, _MOST_QUALITY = 1e-6, 1e6
_NUM_KEY_RANGES = 64


def prose_ratio() -> Column:
    """Return a cheap quality score: the fraction of whitespace and non-uppercase letters."""
    non_prose_length = F.length(
        F.regexp_replace(text_or_empty(), r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "")
    )
    return 1 - F.try_divide(non_prose_length, F.length(text_or_empty()))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights` (code point order, null last)."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    index = (F.col("position") - 1) % len(weights)
    return sources.select(
        "source", F.lit([float(weight) for weight in weights])[index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target` size, and the number of sampled `copies`.

    A budget of `budget_share` times the corpus size is allocated across sources by `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times the source size, and the excess
    is redistributed to other sources. A source first contributes as many full epochs as fit. For
    the remainder, its documents are ordered by exponential keys divided by their `quality` (default:
    `prose_ratio`) and selected as long as that brings the total closer to the target. The total is
    therefore within half a document of the target.

    `size` defaults to the word count. Documents with null or zero size are never sampled. Null is
    treated as a regular source, and sources without a positive weight get no budget. Documents
    without a positive quality sort last. Keys are hashes of id and text, so results are
    deterministic, and rows with equal keys, such as duplicates, are sampled together.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    size = count_matches(text_or_empty(), WORD_PATTERN) if size is None else size
    size = F.greatest(size.cast("long"), F.lit(0))
    sampling_key = _exponential_key(prose_ratio() if quality is None else quality)
    source_key = F.struct(F.col("source").alias("source"))

    with written_steps(docs.sparkSession, "mix") as workspace:
        draws = workspace.save(
            docs.select(
                source_key.alias("key"), sampling_key.alias("draw"), size.alias("size")
            )
            .groupBy("key", "draw")
            .agg(F.sum("size").alias("size"))
        )
        sources = workspace.save(
            _aggregate_sources(draws, weights.select(source_key.alias("key"), "weight"))
        )
        targets = workspace.save(_with_targets(sources, budget_share, max_epochs))
        plan = targets.join(
            _find_sampling_cutoffs(workspace, draws, targets), "key", "left"
        ).select(
            "key",
            "source_size",
            "target",
            F.struct("epochs", "last_draw").alias("copies"),
        )
        plan = materialize(plan, "mix")

    keyed_docs = docs.withColumn(
        "size", F.struct(size.alias("size"), sampling_key.alias("draw"))
    )
    extra_copy = F.when(F.col("size.draw") <= F.col("copies.last_draw"), 1).otherwise(0)
    copies = F.when(
        F.col("size.size") > 0, F.col("copies.epochs") + extra_copy
    ).otherwise(0)
    return left_join_lookup(keyed_docs, source_key, plan).withColumns(
        {"size": F.col("size.size"), "copies": copies.cast("int")}
    )


def explode_epochs(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a zero-based `epoch`."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    return mixed_docs.withColumn("epoch", F.explode(epochs))


def _exponential_key(quality: Column) -> Column:
    """Return the log of an exponential variate with rate `quality`. The log preserves sort order."""
    uniform = (F.shiftrightunsigned(F.xxhash64(row_key()), 12) + 0.5) / 2.0**52
    positive_quality = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_LEAST_QUALITY)
    )
    return F.log(-F.log(uniform) / F.least(positive_quality, F.lit(_MOST_QUALITY)))


def _aggregate_sources(draws: DataFrame, weights: DataFrame) -> DataFrame:
    source_stats = draws.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    source_weights = weights.groupBy("key").agg(
        F.max("weight").cast("double").alias("weight")
    )
    return source_stats.join(source_weights, "key", "left").withColumn("weight", weight)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` size and number of full `epochs` using water-filling.

    The size per unit of weight is increased until no additional source reaches its cap.
    """
    size_cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = scale * weight >= size_cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, size_cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return sources.withColumn("target", F.least(scale * weight, size_cap)).withColumn(
        "epochs", epochs
    )


def _find_sampling_cutoffs(
    workspace: Workspace, draws: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the largest sampling key included in each source's fractional epoch.

    To avoid sorting a whole source in one task, its keys are grouped into a few range buckets.
    Prefix sums identify the bucket where the budget runs out, and only that bucket is subdivided,
    until it contains a single key.
    """
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    budgets = targets.select("key", "low", "high", budget.alias("left")).filter(
        "left > 0"
    )
    pending = draws.join(budgets, "key")
    selected_buckets = []

    remaining = F.col("left")
    bucket_size = F.col("in_band")
    is_single_key = F.col("low") == F.col("high")
    preceding_size = (
        F.sum(bucket_size).over(Window.partitionBy("key").orderBy("low")) - bucket_size
    )
    is_selected = remaining >= F.when(is_single_key, bucket_size / 2).otherwise(
        bucket_size
    )
    needs_split = (remaining > 0) & ~is_selected & ~is_single_key
    while True:
        buckets, any_needs_split = workspace.save_measured(
            pending.groupBy(
                "key", "left", F.width_bucket("draw", "low", "high", _NUM_KEY_RANGES)
            )
            .agg(F.sum("size"), F.min("draw"), F.max("draw"))
            .toDF("key", "left", "band", "in_band", "low", "high")
            .withColumn("left", remaining - preceding_size),
            F.bool_or(needs_split),
        )
        selected_buckets.append(buckets.filter(is_selected))
        if not any_needs_split:
            return (
                union_by_name(*selected_buckets)
                .groupBy("key")
                .agg(F.max("high").alias("last_draw"))
            )
        with_bounds = pending.select(*draws.columns).join(
            buckets.filter(needs_split), "key"
        )
        pending = workspace.save(
            with_bounds.filter("draw BETWEEN low AND high"), replacing=pending
        )
