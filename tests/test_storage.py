"""Tests for scratch directories on shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from eventweir import storage


def make_stub_session(spark, master, conf):
    """Return a stub session with the given master and conf, using the real session's file systems."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_creates_unique_scratch_dirs_under_configured_dir(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, "yarn", {storage.CHECKPOINT_DIR_CONF: str(tmp_path)}
    )
    scratch_dirs = {
        Path(storage.create_scratch_dir(cluster_session, "work")) for _ in range(2)
    }
    assert len(scratch_dirs) == 2 and scratch_dirs == set(tmp_path.iterdir())


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_CONF):
        storage.create_scratch_dir(make_stub_session(spark, "yarn", {}), "work")


def test_cannot_take_ownership_of_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.OwnFolder(spark, str(tmp_path))
