"""Tests that long-running jobs limit concurrency and release memory between steps."""

import logging
import time
from itertools import accumulate
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JError

from repotide import memory
from repotide.plans.catalog import QUERIES
from repotide.sources.store import Update
from tests.awkward import RUNS, generate_edge_case_tables
from tests.support import assert_matches_sql, write_export


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("long-jobs"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def events(monkeypatch):
    """Record each memory release and the start and end of each store write, in order."""
    event_log = []
    original_write = Update.write
    original_trim = memory._trim_native_heap

    def write_spy(update, name, *args):
        event_log.append(("start", name))
        path = original_write(update, name, *args)
        event_log.append(("end", name))
        return path

    def trim_spy(context):
        original_trim(context)
        event_log.append(("release", None))

    monkeypatch.setattr(Update, "write", write_spy)
    monkeypatch.setattr(memory, "_trim_native_heap", trim_spy)
    monkeypatch.setattr(memory, "SECONDS_BETWEEN_RELEASES", 0)
    return event_log


def max_event_count_lead(events, leading_kind, lagging_kind):
    """Return the peak running count of `leading_kind` events minus `lagging_kind` events."""
    return max(
        accumulate(
            (kind == leading_kind) - (kind == lagging_kind) for kind, _ in events
        )
    )


def test_release_memory_runs_gc_and_trims_native_heap(spark, events, caplog):
    weak_ref = spark._jvm.java.lang.ref.WeakReference("no longer needed")
    with caplog.at_level(logging.DEBUG, memory.logger.name):
        memory.release_memory(spark)
    assert weak_ref.get() is None
    trim_unsupported = "NoSuchMethodException: systemTrimNativeHeap" in caplog.text
    assert (
        "Trim native heap" in caplog.text
        or "Not available" in caplog.text
        or trim_unsupported
    )


def test_release_memory_tolerates_jvm_without_trim_support(spark, events):
    with patch.object(spark.sparkContext._gateway, "new_array", side_effect=Py4JError):
        memory.release_memory(spark)
    assert events == [("release", None)]


def test_release_memory_is_throttled(spark, events, monkeypatch):
    monkeypatch.setattr(memory, "SECONDS_BETWEEN_RELEASES", 600)
    monkeypatch.setattr(memory, "_released_at", time.monotonic() - 600)
    for _ in range(3):
        memory.release_memory(spark)
    assert events == [("release", None)]


def test_ingest_limits_concurrency_and_releases_memory_before_writes(
    spark, folder, events
):
    result_df = QUERIES["collect_daily_incremental"](spark, folder)
    assert_matches_sql(result_df, "collect_daily_incremental", folder)
    assert max_event_count_lead(events, "start", "end") <= 2
    assert max_event_count_lead(events, "start", "release") <= 0
    assert events[-1] == ("release", None)


def test_memory_is_released_before_and_after_each_digest_write(spark, folder, events):
    result_df = QUERIES["refresh_with_digests"](spark, folder)
    assert_matches_sql(result_df, "refresh_with_digests", folder)
    digest_indices = [
        i for i, event in enumerate(events) if event == ("start", "digests")
    ]
    surrounding_events = [
        [kind for kind, _ in events[i - 1 : i + 3]] for i in digest_indices
    ]
    assert surrounding_events == [["release", "start", "end", "release"]] * len(RUNS)
    assert max_event_count_lead(events, "start", "end") <= 2


def test_publish_limits_concurrency_and_releases_memory_before_writes(
    spark, folder, events
):
    pages_df = QUERIES["collect_and_publish_reports"](spark, folder)
    assert pages_df.select("report").distinct().count() == 7
    assert max_event_count_lead(events, "start", "end") <= 2
    assert max_event_count_lead(events, "start", "release") <= 0
