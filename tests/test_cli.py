"""End-to-end tests for the command-line interface."""

import json

import pytest

from repotide.cli import main
from repotide.plans.catalog import QUERIES
from tests.support import NEW_YEAR, pull_record, response, write_export


def test_backfill_and_publish_apply_owner_and_repo_filters(spark, tmp_path):
    repos = ["o/a", "o/b", "other/a"]
    landing_dir = write_export(
        tmp_path / "landing",
        collection_runs=[(NEW_YEAR, 30)],
        pull_pages=[response([pull_record(1)], repo=repo) for repo in repos],
    )
    store_arg = f"--store={tmp_path}/store"
    site_arg = f"--site={tmp_path}/site"
    main(["backfill", f"--landing={landing_dir}", store_arg, "--owner=o"])
    main(["publish", store_arg, site_arg, "--repo=o/b"])
    main(["publish-owners", store_arg, site_arg])

    (summary_path,) = tmp_path.glob("site/summary/*/page-00001.json")
    assert json.loads(summary_path.read_text())["pr_count"] == 1
    files = tmp_path.glob("site/owner-reports/*/shelf=0/part-*")
    pages = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [page["owner"] for page in pages] == ["o"] * 7
    assert {page["report"]: page["document"] for page in pages}["summary"][
        "pr_count"
    ] == 2


def test_missing_store_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["publish", f"--store={tmp_path}/nowhere", f"--site={tmp_path}/site"])
    assert "There is no store" in capsys.readouterr().err


def test_list_command_prints_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
