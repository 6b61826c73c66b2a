"""Ingestion tests: merge rules, lookback, and exactly-once semantics across crashes and replays."""

import pytest
from pyspark.errors import StreamingQueryException

from repotide.jobs import ingest
from repotide.jobs.parts import RunPart, get_applied_parts
from repotide.operators import merge
from repotide.schemas import (
    COMMITS,
    PAGE_TABLES,
    PULL_REQUESTS,
    REJECTS,
    REVIEWS,
    STORE_TABLES,
)
from repotide.scope import ALL_REPOS, Scope
from repotide.sources.landing import Landing, Run
from repotide.sources.store import Store, open_tables
from repotide.streaming.refresh import AS_MARKED, ingest_incremental
from tests.awkward import RUNS, generate_edge_case_tables
from tests.support import (
    NEW_YEAR,
    SimulatedCrash,
    at,
    commit,
    commit_record,
    pr,
    pull_record,
    response,
    review,
    review_record,
    rows,
    crash_at_commit,
    write_export,
)

FIRST = Run(at(days=30), 30)
SECOND = Run(at(days=31), 90)


def read_store_tables(snapshot):
    return [rows(snapshot.read(table)) for table in STORE_TABLES]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Create a landing folder with two overlapping runs; the first's cutoff is exactly NEW_YEAR."""
    before_cutoff = at(seconds=-1)
    return write_export(
        tmp_path_factory.mktemp("landing"),
        collection_runs=[(run.at, run.lookback_days) for run in (FIRST, SECOND)],
        pull_pages=[
            response(
                [pull_record(1, merged=at(hours=5)), pull_record(2, before_cutoff)],
                FIRST.at,
            ),
            response(
                [pull_record(1, at(days=1), title="new", login="bo")] * 2 + [{}],
                SECOND.at,
            ),
        ],
        review_pages=[
            response([review_record("cy"), {"state": None}], FIRST.at),
            response([review_record("cy")], FIRST.at, pr_number=2),
            response([review_record("cy")], SECOND.at),
        ],
        commit_pages=[
            response([commit_record("a"), commit_record("b", before_cutoff)], FIRST.at),
            response([commit_record("a", name="Other")], SECOND.at, repo="fork/a"),
            response([commit_record("unfinished")], at(days=40)),
        ],
        code_frequency_pages=[
            response([[0, 9, -9], [604800, 5, -1]], FIRST.at),
            response("{}", SECOND.at, status=202),
            response([[0, 0, 0]], SECOND.at),
        ],
    )


EXPECTED_AFTER_FIRST_RUN = [
    [pr(1, merged=at(hours=5), reviews=2)],
    [commit("a")],
    [review(1, "cy", NEW_YEAR)],
    [("o/a", 0, 9, 9), ("o/a", 604800, 5, 1)],
]
EXPECTED_AFTER_BOTH_RUNS = [
    [pr(1, author="bo", reviews=1)],
    [commit("a")],
    [review(1, "cy", NEW_YEAR)] * 2,
    [("o/a", 0, 0, 0), ("o/a", 604800, 5, 1)],
]


def test_ingest_applies_per_table_merge_rules(spark, landing, tmp_path):
    assert (
        read_store_tables(ingest.ingest(spark, landing, str(tmp_path), FIRST))
        == EXPECTED_AFTER_FIRST_RUN
    )
    snapshot = ingest.ingest(spark, landing, str(tmp_path), SECOND)
    assert read_store_tables(snapshot) == EXPECTED_AFTER_BOTH_RUNS
    assert rows(snapshot.read(REJECTS).select("source", "position", "reason")) == [
        ("code_frequency_pages", 0, "not_ready"),
        ("pull_pages", 3, "no_number"),
        ("review_pages", 2, "null_state"),
    ]
    assert ingest.ingest(spark, landing, str(tmp_path), FIRST) == snapshot


def test_late_arriving_run_does_not_overwrite_newer_values(spark, landing, tmp_path):
    ingest.ingest(spark, landing, str(tmp_path), SECOND)
    prs, _, reviews, weekly_stats = read_store_tables(
        ingest.ingest(spark, landing, str(tmp_path), FIRST)
    )
    assert prs == [pr(1, author="bo", created=at(days=1), title="new", reviews=1)]
    assert [reviews, weekly_stats] == EXPECTED_AFTER_BOTH_RUNS[2:]


def test_ingest_without_lookback_keeps_old_records(spark, landing, tmp_path):
    snapshot = ingest.ingest(
        spark, landing, str(tmp_path), Run(FIRST.at, lookback_days=None)
    )
    assert [len(table) for table in read_store_tables(snapshot)] == [2, 2, 2, 2]


def test_strict_ingest_fails_on_incomplete_pull_request(spark, landing, tmp_path):
    snapshot = ingest.ingest(spark, landing, str(tmp_path), FIRST, strict=True)
    with pytest.raises(ingest.IncompleteRecordError, match="no_number"):
        ingest.ingest(spark, landing, str(tmp_path), SECOND, strict=True)
    assert open_tables(spark, str(tmp_path)) == snapshot


def test_ingest_rejects_unfinished_run(spark, landing, tmp_path):
    with pytest.raises(ingest.UnfinishedRunError):
        ingest.ingest(spark, landing, str(tmp_path), Run(at(days=40)))


def test_backfill_deduplicates_stored_reviews_without_new_runs(spark, tmp_path):
    folder = write_export(tmp_path, reviews=[review(1, "cy", None)] * 2)
    snapshot = ingest.backfill(spark, folder, folder, dedupe_reviews=True)
    assert rows(snapshot.reviews) == [review(1, "cy", None)]
    assert ingest.backfill(spark, folder, folder, dedupe_reviews=True) == snapshot


def test_crashed_ingest_commits_nothing_and_retry_applies_once(
    spark, landing, tmp_path
):
    ingest.ingest(spark, landing, str(tmp_path), FIRST)
    with crash_at_commit("before"), pytest.raises(SimulatedCrash):
        ingest.ingest(spark, landing, str(tmp_path), SECOND)
    assert (
        read_store_tables(open_tables(spark, str(tmp_path))) == EXPECTED_AFTER_FIRST_RUN
    )
    assert (
        read_store_tables(ingest.ingest(spark, landing, str(tmp_path), SECOND))
        == EXPECTED_AFTER_BOTH_RUNS
    )


def test_separately_ingested_tables_catch_up_without_duplicates(
    spark, landing, tmp_path
):
    ingest.backfill(spark, landing, str(tmp_path), tables=[REVIEWS])
    ingest.ingest(spark, landing, str(tmp_path), FIRST)
    assert (
        read_store_tables(ingest.backfill(spark, landing, str(tmp_path)))
        == EXPECTED_AFTER_BOTH_RUNS
    )


def test_incremental_ingest_skips_backfilled_runs(spark, landing, tmp_path):
    snapshot = ingest.backfill(spark, landing, f"{tmp_path}/store")
    assert get_applied_parts(snapshot, COMMITS) == [RunPart(FIRST), RunPart(SECOND)]
    assert (
        ingest_incremental(spark, landing, f"{tmp_path}/store", f"{tmp_path}/progress")
        == snapshot
    )


def test_incremental_ingest_lookback_defaults_to_30_days(spark, landing, tmp_path):
    snapshot = ingest_incremental(spark, landing, f"{tmp_path}/a", f"{tmp_path}/b")
    assert read_store_tables(snapshot) == EXPECTED_AFTER_BOTH_RUNS
    snapshot = ingest_incremental(
        spark, landing, f"{tmp_path}/c", f"{tmp_path}/d", lookback_days=29
    )
    assert read_store_tables(snapshot)[:3] == [[], [], []]


def test_incremental_ingest_with_crashes_matches_backfill(spark, tmp_path):
    archive = write_export(tmp_path / "archive", **generate_edge_case_tables(seed=5))
    live_landing = Landing(spark, f"{tmp_path}/landing")
    for page_table in PAGE_TABLES:
        live_landing.save(page_table, Landing(spark, archive).read(page_table))

    def refresh():
        folders = live_landing.folder, f"{tmp_path}/store", f"{tmp_path}/progress"
        return ingest_incremental(spark, *folders, AS_MARKED, digests=True)

    assert read_store_tables(refresh()) == [[], [], [], []]
    for marker, crash_point in zip(RUNS, ["before", "after"] * 2):
        live_landing.mark_finished(Run(*marker))
        with crash_at_commit(crash_point), pytest.raises(StreamingQueryException):
            refresh()
        snapshot = refresh()
    assert snapshot.version == len(RUNS)
    assert refresh() == snapshot
    digests_df = ingest.read_digests(snapshot).filter("section = 'prs_collected'")
    assert rows(digests_df.select("run_at")) == [(run_at,) for run_at, _ in RUNS]
    assert read_store_tables(snapshot) == read_store_tables(
        ingest.backfill(spark, archive, f"{tmp_path}/rebuilt")
    )


def test_overlapping_scopes_ingest_each_record_once(spark, tmp_path):
    repos = ["o/a", "o/b", "o2/a"]
    landing = write_export(
        tmp_path / "landing",
        collection_runs=[(FIRST.at, 30)],
        pull_pages=[response([pull_record(1)], FIRST.at, repo) for repo in repos],
        review_pages=[
            response([review_record("cy")], FIRST.at, repo) for repo in repos
        ],
    )
    folders = landing, f"{tmp_path}/store", f"{tmp_path}/progress"
    scopes = [
        Scope(repo="o/a"),
        Scope(owner="o"),
        Scope(repo="o/b"),
        ALL_REPOS,
        Scope("o2"),
    ]
    for scope, repo_count in zip(scopes, [1, 2, 2, 3, 3]):
        snapshot = ingest_incremental(spark, *folders, scope=scope, digests=True)
        assert rows(snapshot.reviews) == [
            review(1, "cy", NEW_YEAR, repo=r) for r in repos[:repo_count]
        ]
    digests_df = ingest.read_digests(snapshot).filter("section = 'prs_collected'")
    assert rows(digests_df.select("version", "owner", "repo", "value")) == [
        (1, None, "o/a", 1),
        (2, "o", None, 1),
        (3, None, None, 1),
    ]


def test_full_table_merges_match_backfill(spark, tmp_path):
    folder = write_export(tmp_path / "export", **generate_edge_case_tables(seed=6))
    before = open_tables(spark, folder)
    source = Landing(spark, folder)
    store = Store(spark, f"{tmp_path}/store").create(seed=before)
    batch = ingest.Batch(source, [RunPart(run) for run in source.finished_runs()])
    merge_fns = (
        merge.upsert_pull_requests,
        merge.insert_new_commits,
        merge.append_reviews,
        merge.upsert_weekly_stats,
    )
    after = ingest.backfill(spark, folder, store.root)
    for table, merge_fn in zip(STORE_TABLES, merge_fns):
        assert rows(merge_fn(before.read(table), batch.records_for(table))) == rows(
            after.read(table)
        )
    replay_changes_df = merge.pull_request_changes(
        after.pull_requests, batch.records_for(PULL_REQUESTS)
    )
    assert replay_changes_df.isEmpty()
