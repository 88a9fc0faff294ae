"""The shared work folder: read from the session, a temporary one only in local mode."""

from __future__ import annotations

import pytest

from chirpml.session import broadcast_if_small, estimated_bytes, shared_folder


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in with only the parts of a session the rule reads."""

    def __init__(self, master, value=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_setting_wins():
    assert shared_folder(_Session("yarn", "hdfs://shared/work/")) == "hdfs://shared/work"


def test_local_sessions_get_a_temporary_folder():
    session = _Session("local[4]")
    folder = shared_folder(session)
    assert folder and session.sparkContext.getCheckpointDir() == folder


def test_clusters_must_name_one():
    with pytest.raises(RuntimeError):
        shared_folder(_Session("spark://head:7077"))


def test_only_small_tables_are_broadcast(spark):
    small, unknown = spark.range(1000), spark.range(1000).crossJoin(spark.range(10**9).toDF("other"))
    assert estimated_bytes(small) <= 10_000
    assert "ResolvedHint" in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in broadcast_if_small(unknown)._jdf.queryExecution().analyzed().toString()
