"""JSON schemas and row conversions for the seven reports."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.rendering import ordered_list, positioned
from repotide.operators.reports import SUMMARY_FIGURES


@dataclass(frozen=True)
class ReportShape:
    """A report's JSON `schema` and the conversions between its rows and its document.

    `fold` aggregates rows into a document, and `unfold` flattens a document into an array of rows.
    Read-only shapes can omit `fold`.
    """

    schema: str
    fold: Callable[[], Column] | None = None
    unfold: Callable[[Column], Column] = positioned

    def rows(self, pages: DataFrame, *keys: str) -> DataFrame:
        """Parse JSON pages of this shape into flat rows."""
        parsed = pages.withColumn("document", F.from_json("json", self.schema))
        return parsed.select(*keys, F.inline(self.unfold(F.col("document"))))


def _list_shape(**field_types: str) -> ReportShape:
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    return ReportShape(f"array<struct<{fields}>>", lambda: ordered_list(*field_types))


def _sections_shape(**field_by_section: str) -> ReportShape:
    """Build a shape with one array of counts per `section`, aliasing `label` to its given field."""
    sections = field_by_section.items()

    def nest_sections() -> Column:
        label, section = F.col("label"), F.col("section")
        section_arrays = (
            ordered_list(label.alias(field), "count", where=section == name).alias(name)
            for name, field in sections
        )
        return F.struct(*section_arrays)

    def flatten_section(document: Column, name: str, field: str) -> Column:
        def build_row(entry: Column) -> Column:
            labeled_entry = entry.withField("section", F.lit(name)).withField(
                "label", entry[field]
            )
            return labeled_entry.dropFields(field)

        return F.transform(positioned(document[name]), build_row)

    section_schemas = (
        f"{name}: array<struct<{field}: string, count: bigint>>"
        for name, field in sections
    )
    return ReportShape(
        f"struct<{', '.join(section_schemas)}>",
        nest_sections,
        lambda document: F.concat(
            *(flatten_section(document, *section) for section in sections)
        ),
    )


def _nest_turnaround() -> Column:
    by_repo = ordered_list("repo", "avg_hours")
    overall = F.coalesce(F.max("overall"), F.lit(0.0))
    return F.struct(overall.alias("avg_hours"), by_repo.alias("by_repo"))


def _flatten_turnaround(document: Column) -> Column:
    def build_row(scope: str, repo: Column, hours: Column) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"), repo.alias("repo"), hours.alias("avg_hours")
        )

    by_repo = F.transform(
        document["by_repo"],
        lambda entry: build_row("repo", entry.repo, entry.avg_hours),
    )
    overall = build_row("overall", F.lit(""), document["avg_hours"])
    first_page_overall = F.array_compact(F.array(F.when(F.col("page") == 1, overall)))
    return F.concat(positioned(first_page_overall), positioned(by_repo))


SUMMARY = ReportShape(
    "struct<pr_count: bigint, commit_count: bigint, avg_lead_time_hours: double>",
    lambda: F.struct(*(F.max(name).alias(name) for name in SUMMARY_FIGURES)),
    F.array,
)
TIMESERIES = _sections_shape(weekly_commits="week", reviewer_activity="reviewer")
HEATMAP = _list_shape(dow="int", hour="int", count="bigint")
PR_DISTRIBUTION = _list_shape(bucket="string", count="bigint")
REVIEW_TURNAROUND = ReportShape(
    "struct<avg_hours: double, by_repo: array<struct<repo: string, avg_hours: double>>>",
    _nest_turnaround,
    _flatten_turnaround,
)
CODE_CHURN = _list_shape(week="string", additions="bigint", deletions="bigint")
CONTRIBUTORS = _sections_shape(commits="author", prs="author", reviews="reviewer")
PANEL = _list_shape(label="string", value="double", weight="double")
