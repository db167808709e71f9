import zipimport
from types import SimpleNamespace

import pytest

from loadlens import runtime


def stub_session_without_checkpoint_dir(master):
    """A stand-in for a session in which ``spark.checkpoint.dir`` is not set."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(stub_session_without_checkpoint_dir("yarn"))


def test_unique_path_uses_configured_checkpoint_dir():
    session = stub_session_without_checkpoint_dir("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert runtime.make_unique_path(session, "job").startswith(
        "hdfs:///shared/loadlens/job-"
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
