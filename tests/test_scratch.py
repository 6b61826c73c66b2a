"""Test scratch directory resolution and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from repotide.sources.scratch import (
    CHECKPOINT_SETTING,
    Workspace,
    materialize,
    scratch_root,
)


def make_fake_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_uses_session_config():
    assert (
        scratch_root(make_fake_session("yarn", **{CHECKPOINT_SETTING: "hdfs:///x/"}))
        == "hdfs:///x"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(make_fake_session(master))


def test_workspace_removes_intermediate_data_and_keeps_result(spark, checkpoints):
    with Workspace(spark, "trial") as workspace:
        result_df = materialize(workspace.save(spark.range(3)), "kept")
        assert list(checkpoints.glob("trial-*"))
    assert not list(checkpoints.glob("trial-*"))
    assert result_df.count() == 3
