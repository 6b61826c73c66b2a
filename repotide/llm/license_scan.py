"""Detect each file's license from its own text, falling back to the nearest directory's license.

Notices are matched to templates by cosine similarity of sparse unigram and bigram TF-IDF vectors.
A prefilter skips a passage only if the template vectors prove that it cannot match. Only the
remaining passages and the paths are shuffled, and only built-in Spark functions are used.
"""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.llm.columns import bind_once, extract_matches, text_or_empty
from repotide.llm.license_templates import NO_LICENSE, TEMPLATES
from repotide.llm.tables import written_steps
from repotide.operators.combine import union_by_name
from repotide.sources.scratch import materialize

_LICENSE_FILE_PATTERN = r"(?i)^(un)?(licen[cs]e|copying)([._-].*)?$"

# Keywords used to find and combine the non-adjacent paragraphs of a single notice.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "unencumbered",
    "cc0",
)
_SPDX_TAG_PATTERN = (
    r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?: (?:OR|AND|WITH) [\w.+-]+){0,20})"
)
_DECIMALS = 6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return the id, path and detected license for each row of `files` (`doc_id`, `path`, `text`).

    `license` and `similarity` come from the best match among the (license, text) `templates`. SPDX
    tags are accepted without validation. `origin` is 'header' for a notice anywhere in the file's
    own text, 'license_file' if the file has a name like LICENSE or COPYING, or 'inherited' if the
    license comes from the nearest directory with such a file, whose path is given in `stated_in`.
    All four are null if no match reaches `min_similarity`. An unrecognized license file propagates
    a null license, since it overrides those in parent directories. Any license takes precedence
    over an "all rights reserved" notice; remaining ties are broken by name.

    Null or empty text matches no license, a null path inherits none, and duplicate rows get
    identical results. Other columns are not read or returned.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    file_name = F.coalesce(F.try_element_at(path_parts, F.lit(-1)), F.lit(""))

    with written_steps(files.sparkSession, "licenses") as workspace:
        index = workspace.save(_build_template_index(files.sparkSession, templates))
        notices = _extract_notices(
            text_or_empty(),
            _build_prefilter(index, min_similarity),
            _select_keywords(templates),
        )
        file_info = files.select(
            "doc_id",
            "path",
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "directory"
            ),
            file_name.rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
            notices.alias("notices"),
        ).withColumn(
            "digest", F.when(F.size("notices") > 0, F.sha2(F.to_json("notices"), 256))
        )
        file_info = workspace.save(file_info)
        with_notices = file_info.filter("digest IS NOT NULL")
        best_matches = _find_best_matches(
            with_notices.dropDuplicates(["digest"]), index, min_similarity
        )
        matched = with_notices.drop("notices").join(
            best_matches.hint("rebalance"), "digest", "left"
        )
        without_notices = file_info.filter("digest IS NULL").drop("notices")
        return materialize(
            _inherit_directory_licenses(
                union_by_name(workspace.save(matched), without_notices)
            ),
            "licenses",
        )


def _build_prefilter(
    index: DataFrame, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a predicate accepting any passage that has an SPDX tag or may reach `min_similarity`.

    By the Cauchy-Schwarz inequality, the cosine similarity to a template is at most the norm of
    that template's weights on the terms it shares with the passage.
    """
    squared_weights = {
        row.term: {posting.template: posting.weight**2 for posting in row.postings}
        for row in index.collect()
    }
    squared_weights_col = F.from_json(
        F.lit(json.dumps(squared_weights)), "map<string, map<string, double>>"
    )
    empty_map = F.create_map().cast("map<string, double>")
    # A similarity just below the threshold may be rounded up to it.
    min_bound = min_similarity - 10**-_DECIMALS

    def add_squares(acc: Column, term: Column) -> Column:
        return F.map_zip_with(
            acc,
            squared_weights_col[term],
            lambda _, total, square: F.coalesce(total + square, total, square),
        )

    def may_match(passage: Column) -> Column:
        shared_terms = F.array_distinct(
            F.filter(_extract_terms(passage), lambda term: term.isin(*squared_weights))
        )
        upper_bound = F.sqrt(
            F.array_max(F.map_values(F.aggregate(shared_terms, empty_map, add_squares)))
        )
        return (upper_bound >= min_bound) | passage.rlike(_SPDX_TAG_PATTERN)

    return may_match


def _select_keywords(templates: Sequence[tuple[str, str]]) -> list[str]:
    """Return the default keywords plus the longest word of each template that has no keyword."""
    keywords = list(_LICENSE_KEYWORDS)
    for _, template_text in templates:
        if not any(keyword in template_text.lower() for keyword in keywords):
            keywords += sorted(re.findall(r"\w+", template_text.lower()), key=len)[-1:]
    return keywords


def _extract_notices(
    text: Column, may_match: Callable[[Column], Column], keywords: Sequence[str]
) -> Column:
    """Extract the candidate passages that may contain a license notice.

    Each sentence, line and paragraph is a passage, as is the full text. Paragraphs containing a
    keyword are joined into one extra passage, so surrounding text does not dilute a long notice.
    """

    def has_keyword(passage: Column) -> Column:
        return bind_once(
            F.lower(passage),
            lambda lowered: F.greatest(*map(lowered.contains, keywords)),
        )

    sentences, lines, paragraphs = (
        F.split(text, delimiter)
        for delimiter in (r"\n|(?<=\.) (?=\D)", r"\n", r"\n[^\w\n]*\n")
    )
    # A segment's terms are a subset of the full text's, but joining paragraphs can add new bigrams.
    segments = F.when(
        may_match(text), F.concat(sentences, lines, paragraphs, F.array(text))
    )
    keyword_passage = F.array_join(F.filter(paragraphs, has_keyword), "\n")
    return F.filter(
        F.array_union(segments.otherwise(F.array()), F.array(keyword_passage)),
        may_match,
    )


def _extract_terms(passage: Column) -> Column:
    """Extract words, version numbers and their bigrams. Versions like 2.0 are normalized to 2."""
    normalized = F.regexp_replace(F.lower(passage), r"(?<=\d)\.0\b|(?<=licen)[cs]", "")

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.zip_with(
            words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
        )
        return F.concat(words, F.array_compact(bigrams))

    return bind_once(
        extract_matches(normalized, r"\p{L}+|\d+(?:\.\d+)?"), append_bigrams
    )


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    terms = passages.select(
        *keys, F.explode(_extract_terms(F.col("passage"))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index (`term`, `idf`, `postings`) of the L2-normalized template vectors.

    Weights are derived only from the templates, so a file's result does not depend on other files.
    """
    template_array = F.lit([list(pair) for pair in templates]).cast(
        "array<array<string>>"
    )
    template_texts = (
        spark.range(0, 1, 1, 1)
        .select(F.posexplode(template_array))
        .select(
            F.col("pos").alias("template"),
            F.col("col")[0].alias("license"),
            F.col("col")[1].alias("passage"),
        )
    )
    idf = 1 + F.log(len(templates) / F.count("*").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        _term_frequencies(template_texts, "template", "license")
        .withColumn("idf", idf)
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _find_best_matches(
    texts: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best-matching `license` and `similarity` across the `notices` of each `digest`."""
    # Small notices explode into many term rows, so these partitions must not be coalesced by size.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passages = texts.select(
        "digest", F.posexplode("notices").alias("number", "passage")
    )
    passages = passages.repartition(num_partitions, "digest", "number")
    # Out-of-vocabulary terms get the minimum IDF, like terms found in every template. The index is
    # safe to broadcast because its size is bounded by the template list.
    term_weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    norm = F.sqrt(
        F.sum(term_weight * term_weight).over(Window.partitionBy("digest", "number"))
    )
    similarities = (
        _term_frequencies(passages, "digest", "number")
        .join(F.broadcast(index), "term", "left")
        .withColumn("own", term_weight / norm)
        .select("digest", "number", "own", F.inline("postings"))
        .groupBy("digest", "number", "template", "license")
        .agg(
            F.round(F.sum(F.col("own") * F.col("weight")), _DECIMALS).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    spdx_tag = F.regexp_extract("passage", _SPDX_TAG_PATTERN, 1)
    spdx_matches = passages.filter(spdx_tag != "").select(
        "digest", spdx_tag, F.lit(1.0)
    )
    matches = similarities.select("digest", "license", "similarity").union(spdx_matches)
    return (
        matches.groupBy("digest")
        .agg(_best_match_agg().alias("best"))
        .select("digest", "best.*")
    )


def _best_match_agg(*extra_cols: str) -> Column:
    license_id = F.col("license")
    sort_key = F.struct(
        license_id.isNull(),
        license_id == NO_LICENSE,
        -F.col("similarity"),
        license_id,
        *extra_cols
    )
    return F.min_by(F.struct("license", "similarity", *extra_cols), sort_key)


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licenses from the nearest enclosing directory with a license file.

    Ancestors are looked up once per directory rather than once per file.
    """
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(_best_match_agg("path").alias("declared"))
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    nearest_licenses = (
        files.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
        .join(directory_licenses.hint("rebalance"), "ancestor")
        .groupBy("directory")
        .agg(F.max_by("declared", F.size("ancestor")).alias("declared"))
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("license").isNotNull(), "header")
        .when(F.col("declared").isNotNull(), "inherited")
    )
    file_license = F.struct("license", "similarity", "path")
    resolved = F.when(origin == "inherited", F.col("declared")).when(
        origin.isNotNull(), file_license
    )
    return files.join(nearest_licenses.hint("rebalance"), "directory", "left").select(
        "doc_id",
        "path",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        origin.alias("origin"),
        resolved["path"].alias("stated_in"),
    )
