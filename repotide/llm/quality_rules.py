"""Rule-based quality filtering, as a cascade that stops at the first rule to reject a document.

All rules are built-in row-level Spark expressions, so the corpus is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.columns import (
    WORD_PATTERN,
    array_sum,
    bind_once,
    count_characters,
    count_matches,
    extract_matches,
    row_key,
    text_or_empty,
)

REPEAT_WINDOW = 5
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each rule name to its rejection condition.
Rules = Mapping[str, Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its mean cost per document and rejection rate on the sample."""

    rule: str
    nanoseconds: float
    selectivity: float


def text_metrics() -> dict[str, Column]:
    """Return the `TEXT_METRICS` expressions over the full `text`. All are 0 for null or empty text.

    `word_chars` counts code points in words and `n_symbols` counts characters in `#*$%&|<>`.
    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts the words in five-word windows that occur more than once, including first occurrences.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = bind_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )
    return {
        "n_words": count_matches(text, WORD_PATTERN),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast(
            "long"
        ),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": n_dup_lines.cast("long"),
        "n_repeat_words": bind_once(
            extract_matches(text, WORD_PATTERN), _count_repeated_words
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Sort by hash to find candidates, then by text to verify."""

    def build_window(start: Column) -> Column:
        window = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    candidates = bind_once(F.sort_array(_hashed_windows(words)), _duplicate_hash_starts)
    repeated = bind_once(
        F.sort_array(F.transform(candidates, build_window)), _duplicate_window_starts
    )
    return bind_once(F.sort_array(repeated), _count_covered_words)


def _hashed_windows(words: Column) -> Column:
    """Encode each window as a long: its hash in the upper 32 bits and its start in the lower 32."""
    n_windows = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW))
    )
    return F.transform(
        windows, lambda window, start: F.shiftleft(F.xxhash64(window), 32) + start
    )


def _duplicate_hash_starts(ordered: Column) -> Column:
    def pair_if_same_hash(left: Column, right: Column) -> Column:
        return F.when(
            F.shiftright(left.bitwiseXOR(right), 32) == 0, F.array(left, right)
        )

    pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), pair_if_same_hash)
    duplicates = F.array_distinct(F.flatten(F.array_compact(pairs)))
    return F.transform(duplicates, lambda packed: packed.bitwiseAND(2**32 - 1))


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        before, after = (F.get(ordered, index + offset)["window"] for offset in (-1, 1))
        return entry["window"].eqNullSafe(before) | entry["window"].eqNullSafe(after)

    return F.filter(ordered, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return array_sum(F.transform(starts, count_new_words))


def standard_rules(metrics: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """Return the default rules for prose in any script that separates words with spaces.

    Pass `metrics` if the table already has the columns from `text_metrics`. Otherwise each rule
    computes the metrics it needs, and only for the documents that reach it.
    """
    text = text_or_empty()
    metrics = metrics or text_metrics()
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    n_lines = count_matches(text, "\n") + 1
    return {
        "too_few_words": n_words < 10,
        "repeated_phrases": 100 * metrics["n_repeat_words"] > 20 * n_words,
        "repeated_lines": 2 * metrics["n_dup_lines"] > n_lines,
        "many_symbols": 10 * metrics["n_symbols"] > n_words,
        "odd_word_length": ~F.try_divide(word_chars, n_words).between(2, 15),
        "few_letters": 2 * count_characters(text, r"\p{L}\p{M}\s") < F.length(text),
        "shouting": 2 * count_characters(text, r"\p{Lu}") > word_chars,
        "many_exclamations": 10 * count_matches(text, "[!?]{2,}") > n_words,
        "trailing_ellipses": 10 * count_matches(text, r"(?m)(\.\.\.|…)$")
        > 3 * (n_lines + 3),
        "placeholder_text": text.rlike("(?i)lorem ipsum"),
    }


def plan_cascade(
    docs: DataFrame, rules: Rules, sample_rows: int = 2000
) -> list[CascadeStep]:
    """Order the rules by rejections per unit of cost, as measured on about `sample_rows` documents.

    Each step greedily selects the best rule for the documents that passed all earlier rules, so
    redundant rules are ranked later. Ties are broken by lower cost, then by input order.
    """
    outcomes = _profile_rules(docs, list(rules.values()), sample_rows)
    sample_size = max(1, sum(outcome.documents for outcome in outcomes))
    remaining = {
        index: CascadeStep(
            name,
            nanoseconds=max(
                1.0, sum(outcome.spent[index] for outcome in outcomes) / sample_size
            ),
            selectivity=_count_rejections(outcomes, index) / sample_size,
        )
        for index, name in enumerate(rules)
    }
    plan = []
    while remaining:
        priorities = {
            index: (
                _count_rejections(outcomes, index) / step.nanoseconds,
                -step.nanoseconds,
            )
            for index, step in remaining.items()
        }
        best = max(priorities, key=priorities.get)
        plan.append(remaining.pop(best))
        outcomes = [outcome for outcome in outcomes if not outcome.verdicts[best]]
    return plan


def _count_rejections(outcomes: list, rule_index: int) -> int:
    return sum(
        outcome.documents for outcome in outcomes if outcome.verdicts[rule_index]
    )


def _profile_rules(
    docs: DataFrame, conditions: Sequence[Column], sample_rows: int
) -> list:
    """Return one row per combination of `verdicts` in the sample, with the time `spent` per rule.

    Each rule is timed on the executors, which excludes scheduling and scan overhead.
    """

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rule(condition: Column) -> Column:
        return bind_once(
            nano_time(),
            lambda start_ns: F.struct(
                condition.alias("verdict"), (nano_time() - start_ns).alias("spent")
            ),
        )

    if not conditions:
        return []
    # Unlike `sample`, a filter is pushed down below any columns the caller has added.
    sample = docs.filter(
        F.pmod(F.xxhash64(row_key()), F.lit(max(1, docs.count()))) < sample_rows
    )
    durations = (
        F.sum(F.col("trials")[index]["spent"]) for index in range(len(conditions))
    )
    return (
        sample.select(F.array(*map(time_rule, conditions)).alias("trials"))
        .groupBy(F.col("trials.verdict").alias("verdicts"))
        .agg(F.count("*").alias("documents"), F.array(*durations).alias("spent"))
        .collect()
    )


def apply_rules(
    docs: DataFrame, rules: Rules | None = None, sample_rows: int = 2000
) -> DataFrame:
    """Add `kept` and `rejected_by`, the first rule in the planned cascade to reject the document.

    The sample only determines rule order. Each document is checked against the rules until one
    rejects it, so `kept` never depends on the timings, though `rejected_by` may if a document
    fails several rules. A null condition does not reject. The standard rules reject null and
    empty text as too short, and give duplicate rows the same result.
    """
    rules = standard_rules() if rules is None else rules
    first_rejection = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in plan_cascade(docs, rules, sample_rows):
        first_rejection = first_rejection.when(rules[step.rule], step.rule)
    return docs.withColumn("rejected_by", first_rejection).withColumn(
        "kept", F.col("rejected_by").isNull()
    )
