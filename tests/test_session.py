"""Where jobs keep checkpoints and output."""

import os
import tempfile
from types import SimpleNamespace

import pytest

from clickpulse import session


def _fake(conf_value, master, context_dir=None):
    calls = []

    class Conf:
        def get(self, key, default=None):
            return conf_value if key == "spark.checkpoint.dir" else default

    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: context_dir,
        setCheckpointDir=lambda path: calls.append(path),
    )
    return SimpleNamespace(conf=Conf(), sparkContext=context), calls


def test_setting_is_used():
    spark, _ = _fake("hdfs:///shared/chk/", "yarn")
    assert session.checkpoint_root(spark) == "hdfs:///shared/chk"


def test_context_checkpoint_dir_gives_its_parent():
    spark, _ = _fake(None, "yarn", "hdfs:///shared/chk/1b2c3d")
    assert session.checkpoint_root(spark) == "hdfs:///shared/chk"


def test_cluster_without_setting_is_an_error():
    spark, _ = _fake(None, "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(spark)


def test_local_session_without_setting_gets_a_fresh_folder():
    spark, calls = _fake(None, "local[2]")
    root = session.checkpoint_root(spark)
    assert os.path.isdir(root) and calls == [root]
    assert root.startswith(tempfile.gettempdir())


def test_run_dirs_are_fresh(spark):
    a = session.new_run_dir(spark, "job")
    b = session.new_run_dir(spark, "job")
    assert a != b
