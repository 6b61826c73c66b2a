"""Tests for store integrity checks, compaction and legacy schema migration."""

import json

import pytest

from repotide import schemas
from repotide.jobs import maintenance
from repotide.sources.store import Store, open_tables
from tests.support import (
    NEW_YEAR,
    SimulatedCrash,
    at,
    commit,
    make_df,
    pr,
    review,
    rows,
    crash_at_commit,
    text,
    write_export,
)

PRS = [pr(1, created=at(days=1), reviews=2)]
REVIEWS = [review(1, "bob", None), review(1, "bob", None), review(1, "cy", NEW_YEAR)]


@pytest.fixture
def store(spark, tmp_path):
    export = write_export(tmp_path / "export", pull_requests=PRS, reviews=REVIEWS)
    return Store(spark, f"{tmp_path}/store").create(seed=open_tables(spark, export))


@pytest.fixture
def old_tables(spark):
    prs = [
        (1, "o/a", 1, "old", "2026-01-01T02:00:00+02:00", text(at(days=2)), 5),
        (2, "o/a", 2, "only old", text(NEW_YEAR), "", None),
        (3, "o/a", 3, "lost", "yesterday", None, 0),
    ]
    reviews = [
        (1, "o/a", 1, "bob", ""),
        (2, "o/a", 3, "dee", ""),
        (3, "o/a", 3, "dee", ""),
    ]
    return {
        schemas.PULL_REQUESTS: make_df(spark, schemas.OLD_PULL_REQUESTS, prs),
        schemas.REVIEWS: make_df(spark, schemas.OLD_REVIEWS, reviews),
    }


def test_audit_reports_all_constraint_violations(spark, tmp_path):
    invalid_export = write_export(
        tmp_path,
        pull_requests=[pr(1), pr(1, title="again"), pr(1, repo="o/b")],
        commits=[commit("a", author=None)],
        reviews=REVIEWS,
    )
    with pytest.raises(maintenance.StoreIntegrityError) as exc_info:
        maintenance.audit(open_tables(spark, invalid_export))
    assert str(exc_info.value).split("; ") == [
        "commits: author is null in 1 rows",
        "pull_requests: key repeats in 1 rows",
    ]


def test_review_compaction_is_atomic_and_idempotent(store):
    with crash_at_commit("before"), pytest.raises(SimulatedCrash):
        maintenance.compact_reviews(store)
    assert rows(store.snapshot().reviews) == REVIEWS
    assert rows(maintenance.compact_reviews(store)) == [("o/a", 3, 2, 1, 2, 1.5)]
    assert rows(maintenance.compact_reviews(store)) == [("o/a", 2, 2, 0, 1, 1.0)]
    assert (
        rows(store.spark.read.parquet(*store.snapshot().paths("reviews")))
        == REVIEWS[1:]
    )


def test_upgrade_drops_ids_and_quarantines_unparseable_rows(
    spark, old_tables, tmp_path
):
    snapshot = maintenance.upgrade_legacy_store(
        Store(spark, str(tmp_path)).create(), old_tables
    )
    assert rows(spark.read.parquet(*snapshot.paths("pull_requests"))) == [
        pr(1, author="", merged=at(days=2), title="old", reviews=5),
        pr(2, author="", title="only old"),
    ]
    assert rows(snapshot.reviews) == [
        review(1, "bob", None, ""),
        *[review(3, "dee", None, "")] * 2,
    ]
    ((table_name, original_json),) = rows(snapshot.read(schemas.UNREADABLE_ROWS))
    assert (table_name, json.loads(original_json)["created_at"]) == (
        "pull_requests",
        "yesterday",
    )


def test_upgrade_parses_string_commit_timestamps(spark, store):
    legacy_commits = [commit("a", text(NEW_YEAR)), commit("b", "never")]
    schema = "sha string, repo string, author string, committed_at string"
    snapshot = maintenance.upgrade_legacy_store(
        store, {schemas.COMMITS: make_df(spark, schema, legacy_commits)}
    )
    assert rows(snapshot.commits) == [commit("a")]
    assert snapshot.read(schemas.UNREADABLE_ROWS).count() == 1


def test_table_compaction_preserves_rows(store, old_tables):
    uncompacted = maintenance.merge_legacy_store(store, old_tables)
    compacted = maintenance.compact_tables(store)
    assert [
        len(snapshot.paths("pull_requests")) for snapshot in (uncompacted, compacted)
    ] == [2, 1]
    assert [
        len(snapshot.paths("reviews")) for snapshot in (uncompacted, compacted)
    ] == [2, 1]
    assert all(
        rows(compacted.read(t)) == rows(uncompacted.read(t))
        for t in schemas.STORE_TABLES
    )
    assert maintenance.compact_tables(store) == compacted


def test_upgrade_leaves_current_schema_rows_unchanged(store):
    current_tables = {
        table: store.snapshot().read(table) for table in schemas.STORE_TABLES
    }
    snapshot = maintenance.upgrade_legacy_store(store, current_tables)
    assert (rows(snapshot.pull_requests), rows(snapshot.reviews)) == (PRS, REVIEWS)


def test_merge_legacy_store_is_idempotent(store, old_tables):
    for _ in range(2):
        snapshot = maintenance.merge_legacy_store(store, old_tables)
        assert rows(snapshot.pull_requests) == [
            pr(1, title="old", reviews=2),
            pr(2, author="", title="only old"),
        ]
        assert rows(snapshot.reviews) == [*REVIEWS, *[review(3, "dee", None, "")] * 2]
