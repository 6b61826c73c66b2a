"""Tests for parsing saved API responses. Bodies are synthetic; some are deliberately malformed."""

import json

import pytest

from repotide.jobs import ingest, maintenance
from repotide.operators import normalize
from repotide.plans import audits
from repotide.schemas import (
    CODE_FREQUENCY_PAGES,
    COMMIT_PAGES,
    PAGE_TABLES,
    PULL_PAGES,
    PULL_REQUESTS,
    REJECTS,
    REVIEW_PAGES,
)
from repotide.sources import pages
from repotide.sources.landing import Landing, Run
from repotide.sources.response_files import land_run
from tests.support import (
    NEW_YEAR,
    at,
    commit_record,
    make_df,
    pull_record,
    response,
    rows,
)


def parse_page_entries(spark, table, *bodies):
    return pages.page_entries(
        make_df(spark, table, [response(body) for body in bodies]), table
    )


def test_page_body_must_be_single_valid_json_array(spark):
    invalid_bodies = [
        None,
        "",
        "null",
        '{"number": 1}',
        '[{"number": 1}, {"number": 2',
        '[{"number": 1}] and more',
        '[{"number": 1}]]',
        '[{"number": 1}][{"number": 2}]',
        '[{"number": 1}],[{"number": 2}]',
        '[{"number": 1},]',
        "[{'number': 1}]",
        '[{"number": 1, "score": NaN}]',
        '[{"number": 1}, {"title": tru}, {"number": 3}]',
    ]
    entries_df = parse_page_entries(
        spark, PULL_PAGES, *invalid_bodies, " [\n] "
    ).select("position", "fault")
    assert rows(entries_df) == [(0, "bad_body")] * len(invalid_bodies)


@pytest.mark.parametrize("kind", PAGE_TABLES, ids=lambda kind: kind.name)
def test_rejects_body_that_escapes_json_wrapper(spark, kind):
    page = "[[1, 2, 3]]" if kind == CODE_FREQUENCY_PAGES else "[{}]"
    suffixes = [
        '],"x":[[1]',
        '],"closed":true} junk',
        f'],"bodies":[{page},{page}',
        f",{page}]}}",
    ]
    entries_df = parse_page_entries(
        spark, kind, page, *(page + suffix for suffix in suffixes)
    )
    assert rows(entries_df.select("position", "fault")) == [
        *[(0, "bad_body")] * 4,
        (1, None),
    ]


def test_truncated_lines_are_quarantined_and_valid_lines_ingested(spark, tmp_path):
    landing = Landing(spark, f"{tmp_path}/landing")
    responses = [response([pull_record(number)], page_no=number) for number in (1, 2)]
    landing.save(PULL_PAGES, make_df(spark, PULL_PAGES, responses).coalesce(1))
    landing.mark_finished(Run(NEW_YEAR))
    (file,) = tmp_path.glob("landing/pull_pages.json/*/*.json")
    truncated_line = (
        file.read_text().splitlines()[1].replace('"page_no":2', '"page_no":3')[:-20]
    )
    file.with_name("torn.json").write_text(f'{truncated_line}\n{{"response_id":')
    (tmp_path / "landing/collection_runs.json/torn.json").write_text('{"run_at":"2026-')

    snapshot = ingest.backfill(
        spark, landing.folder, f"{tmp_path}/store", [PULL_REQUESTS]
    )
    assert rows(snapshot.pull_requests.select("number")) == [(1,), (2,)]
    assert rows(snapshot.read(REJECTS).select("repo", "reason")) == [
        ("o/a", "damaged_line")
    ]
    rejects_df = maintenance.quarantine(landing, f"{tmp_path}/quarantine")
    assert rows(
        rejects_df.filter("file LIKE '%/torn.json'").select(
            "reason", "repo", "raw_text"
        )
    ) == [
        ("damaged_line", None, '{"response_id":'),
        ("damaged_line", "o/a", truncated_line),
    ]
    retries_df = audits.requests_to_retry(spark, landing.folder)
    assert rows(retries_df.select("page_no", "reason")) == [(3, "damaged_line")]


def test_empty_response_files_count_as_lost_pages(spark, tmp_path):
    run = Run(NEW_YEAR)
    landing = Landing(spark, f"{tmp_path}/landing")
    folder = tmp_path / f"dump site/pull_pages/run={run.id}/org=o/repo=c++ é%3D"
    folder.mkdir(parents=True)
    for name, body in {"1-1-200": "[]", "2-2-200": "", "3-3-502": ""}.items():
        (folder / f"{name}.json").write_text(body)
    land_run(f"{tmp_path}/dump site", landing, run)
    health_df = audits.collection_health(spark, landing.folder)
    assert rows(health_df.select("repo", "responses", "lost_pages")) == [
        ("o/c++ é=", 3, 2)
    ]


def test_pull_request_text_is_preserved_verbatim(spark):
    title = ' "quoted"\t\\ é é 😀 }],{\n'
    entries_df = parse_page_entries(
        spark, PULL_PAGES, [pull_record(2**40, title=title, login=None), {}]
    )
    assert rows(
        normalize.normalize_pull_requests(entries_df).drop(
            "response_id", "run_at", "repo"
        )
    ) == [
        (1, 2**40, title, "", NEW_YEAR, None, True),
        (2, None, None, "", None, None, False),
    ]


def test_missing_review_fields_use_defaults_but_explicit_nulls_drop_record(spark):
    page = [
        {"state": None},
        {},
        {"submitted_at": None},
        {"user": None},
        {"user": {"login": None}},
    ]
    page.append({"user": {"login": "null"}, "submitted_at": "soon", "state": '"x"'})
    result_df = normalize.normalize_reviews(
        parse_page_entries(spark, REVIEW_PAGES, page)
    )
    assert rows(result_df.select("position", "reviewer", "submitted_at", "state")) == [
        (2, "unknown", None, ""),
        (4, "unknown", None, ""),
        (6, "null", None, '"x"'),
    ]


def test_skipped_commits_do_not_shift_positions(spark):
    page = [
        {"sha": "a", "commit": {"author": None}},
        commit_record("b", name="", login="ann"),
    ]
    result_df = normalize.normalize_commits(
        parse_page_entries(spark, COMMIT_PAGES, page)
    )
    assert rows(result_df.select("position", "sha", "author")) == [(2, "b", "")]


def test_deletions_are_normalized_to_absolute_values(spark):
    entries_df = parse_page_entries(
        spark, CODE_FREQUENCY_PAGES, [[604800, 2**33, -7], [0, 0, 3]], [], "{}"
    )
    result_df = normalize.normalize_code_frequency(entries_df).select(
        "week_ts", "additions", "deletions"
    )
    assert rows(result_df) == [(0, 0, 3), (604800, 2**33, 7)]


def test_json_landing_round_trip(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    responses_df = make_df(
        spark,
        PULL_PAGES,
        [
            response("[\r\n]", repo="007/1e3"),
            response(None, at(days=1), "null/null", status=502),
        ],
    )
    landing.save(PULL_PAGES, responses_df)
    landing.mark_finished(Run(at(days=1), 30))
    assert rows(landing.read(PULL_PAGES)) == rows(responses_df)
    assert landing.finished_runs() == [Run(at(days=1), 30)]
    assert rows(landing.read(COMMIT_PAGES)) == []


def test_reading_one_run_prunes_other_partitions(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    landing.save(PULL_PAGES, make_df(spark, PULL_PAGES, [response([pull_record(1)])]))
    (tmp_path / "pull_pages.json/run=5").mkdir()
    (tmp_path / "pull_pages.json/run=5/part.json").write_text("not JSON")
    assert pages.read_pull_requests(landing, [Run(NEW_YEAR)]).count() == 1


def test_landing_response_files_is_idempotent(spark, tmp_path):
    run = Run(NEW_YEAR)
    landing = Landing(spark, f"{tmp_path}/landing")
    response_files = {
        "pull_pages/{}/org=007/repo=1e3/4-1-200.json": json.dumps(
            [pull_record(7)], indent=2
        ),
        "pull_pages/{}/org=007/repo=null/5-2-403.json": "{}",
        "review_pages/{}/org=007/repo=.config/pr_number=7/1-1-200.json": "[{}]",
        "code_frequency_pages/{}/org=007/repo=1e3/1-3-200.json": "[[0, 1, -2]]",
    }
    for path_template, body in response_files.items():
        file = tmp_path / path_template.format(f"run={run.id}")
        file.parent.mkdir(parents=True)
        file.write_text(body)
    for _ in range(2):
        land_run(str(tmp_path), landing, run)

    assert landing.finished_runs() == [run]
    prs_df = pages.read_pull_requests(landing)
    assert rows(
        prs_df.select("response_id", "repo", "page_no", "record.number", "fault")
    ) == [
        (4, "007/1e3", 1, 7, None),
        (5, "007/null", 2, None, "bad_status"),
    ]
    assert rows(pages.read_reviews(landing).select("repo", "pr_number")) == [
        ("007/.config", 7)
    ]
    assert rows(pages.read_code_frequency(landing).select("attempt", "record")) == [
        (3, [0, 1, -2])
    ]


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Landing(spark, f"{tmp_path}/nowhere").finished_runs()


def test_quarantine_preserves_raw_text(spark, tmp_path):
    landing = Landing(spark, f"{tmp_path}/landing")
    responses = [
        response([pull_record(1), {"number": 2, "extra": [1]}]),
        response("busy", status=403),
    ]
    landing.save(PULL_PAGES, make_df(spark, PULL_PAGES, responses))
    maintenance.quarantine(landing, f"{tmp_path}/quarantine")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rows(quarantined_df.select("position", "reason", "raw_text")) == [
        (0, "bad_status", "busy"),
        (2, "no_title", '{"number":2,"extra":[1]}'),
    ]
