"""Test store versioning, upserts and failure handling."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from repotide.schemas import COMMITS, STORE_TABLES, WEEKLY_CODE_STATS
from repotide.sources.landing import Landing
from repotide.sources.store import (
    MAX_LAYERS,
    RETRACTED,
    ConcurrentUpdateError,
    MissingStoreError,
    Store,
    open_tables,
    read_table,
    write_table,
)
from tests.support import (
    commit,
    make_df,
    nothing_is_small,
    rows,
    settings,
    write_export,
)


def test_new_store_has_empty_tables_with_declared_schemas(spark, tmp_path):
    Store(spark, str(tmp_path)).create()
    for table in STORE_TABLES:
        df = read_table(spark, str(tmp_path), table)
        assert (df.dtypes, df.count()) == (list(table.types.items()), 0)


def test_missing_store_raises_error(spark, tmp_path):
    with pytest.raises(MissingStoreError):
        open_tables(spark, f"{tmp_path}/nowhere")
    with pytest.raises(MissingStoreError):
        Store(spark, str(tmp_path)).update()


def test_changes_are_visible_only_after_commit_and_old_snapshots_stay_readable(
    spark, tmp_path
):
    old_snapshot = write_table(
        make_df(spark, COMMITS, [commit("a")]), str(tmp_path), COMMITS
    )
    store = Store(spark, str(tmp_path))
    update = store.update()
    update.replace(COMMITS, make_df(spark, COMMITS, [commit("b")]))
    assert rows(store.snapshot().commits) == [commit("a")]
    update.commit()
    assert rows(store.snapshot().commits) == [commit("b")]
    assert rows(store.snapshot(old_snapshot.version).commits) == [commit("a")]


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path)).create()
    first_update = store.update()
    second_update = store.update()
    second_update.add(COMMITS, make_df(spark, COMMITS, [commit("b")]))
    first_update.commit()
    with pytest.raises(ConcurrentUpdateError):
        second_update.commit()
    assert rows(store.snapshot().commits) == []


@pytest.mark.parametrize(
    "changed_share", [0, 1000], ids=["rewriting", "merging changes"]
)
def test_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, monkeypatch, changed_share
):
    monkeypatch.setattr("repotide.sources.store.MAX_CHANGED_SHARE", changed_share)
    rng, store, expected = random.Random(0), Store(spark, str(tmp_path)).create(), {}
    for step in range(2 * MAX_LAYERS + 3):
        changes = [
            ("o/a", week, step, rng.randrange(4)) for week in rng.sample(range(30), 8)
        ]
        expected |= {change[1]: change for change in changes}
        update = store.update()
        changes_df = make_df(spark, WEEKLY_CODE_STATS, changes)
        update.add(
            WEEKLY_CODE_STATS, changes_df.withColumn(RETRACTED, F.col("deletions") == 0)
        )
        snapshot = update.commit()
        assert snapshot == store.snapshot()
        assert rows(snapshot.weekly_code_stats) == sorted(
            row for row in expected.values() if row[3]
        )
        assert len(snapshot.paths(WEEKLY_CODE_STATS.name)) <= MAX_LAYERS


def test_large_table_is_rebucketed_only_when_more_buckets_are_needed(spark, tmp_path):
    update = Store(spark, f"{tmp_path}/it's 100% odd").create().update()
    update.add(COMMITS, make_df(spark, COMMITS, [commit("a"), commit("b")]))
    layouts = []
    for partitions in ("4", "3", "9"):
        with nothing_is_small(spark), settings(
            spark, {"spark.sql.shuffle.partitions": partitions}
        ):
            assert rows(update.joinable(COMMITS)) == [commit("a"), commit("b")]
        layouts.append((update.state().buckets(COMMITS), *update.layers(COMMITS)))
    assert [num_buckets for num_buckets, _ in layouts] == [4, 4, 16] and layouts[
        0
    ] == layouts[1]
    assert spark.catalog.listTables() == []


def test_appends_respect_layer_limit_and_drop_undeclared_columns(spark, tmp_path):
    update = Store(spark, str(tmp_path)).create().update()
    for sha in range(MAX_LAYERS + 2):
        update.add(
            COMMITS, make_df(spark, COMMITS, [commit(sha)]).withColumn("note", F.lit(1))
        )
        layers_before = update.layers(COMMITS)
        assert update.add(COMMITS, make_df(spark, COMMITS)).count() == 0
        assert (
            update.layers(COMMITS) == layers_before and len(layers_before) <= MAX_LAYERS
        )
    written_df = spark.read.parquet(
        *update.commit().paths(COMMITS.name), mergeSchema=True
    )
    assert rows(written_df) == [commit(sha) for sha in range(MAX_LAYERS + 2)]


def test_opening_store_does_not_modify_session_config(spark, tmp_path):
    new_session = spark.newSession()
    conf_before = new_session.conf.getAll
    Store(new_session, str(tmp_path)).create().snapshot()
    Landing(new_session, str(tmp_path))
    assert new_session.conf.getAll == conf_before


def test_only_superseded_and_orphaned_folders_are_unused(spark, tmp_path):
    store = Store(spark, str(tmp_path)).create()
    df = make_df(spark, COMMITS, [commit("a")])
    first_snapshot = write_table(df, str(tmp_path), COMMITS)
    store.update().add(COMMITS, df)
    assert store.unused_folders() == []
    write_table(df, str(tmp_path), COMMITS)
    (orphaned_dir,) = store.unused_folders(keep_versions=2)
    assert store.unused_folders() == [*first_snapshot.paths(COMMITS.name), orphaned_dir]


def test_seed_is_read_in_place_and_not_modified(spark, tmp_path):
    export_dir = write_export(tmp_path / "export", commits=[commit("a")])
    update = (
        Store(spark, f"{tmp_path}/store")
        .create(seed=open_tables(spark, export_dir))
        .update()
    )
    update.add(COMMITS, make_df(spark, COMMITS, [commit("b")]))
    assert rows(update.commit().commits) == [commit("a"), commit("b")]
    assert rows(read_table(spark, export_dir, COMMITS)) == [commit("a")]


def test_converting_export_to_store_preserves_rows(spark, tmp_path):
    export_dir = write_export(tmp_path, commits=[commit("a")])
    assert rows(Store(spark, export_dir).create().snapshot().commits) == [commit("a")]


def test_copied_store_reads_its_own_files(spark, tmp_path):
    write_table(make_df(spark, COMMITS, [commit("a")]), f"{tmp_path}/first", COMMITS)
    shutil.copytree(tmp_path / "first", tmp_path / "second copy")
    copied_df = read_table(spark, f"{tmp_path}/second copy", COMMITS)
    assert rows(copied_df) == [commit("a")]
    assert all("/second" in file for file in copied_df.inputFiles())
