"""Guard rails: the shared work folder must be configured; broadcasts only under a checked size."""

from __future__ import annotations

import pytest

from valence.session import shared_root, work_dir
from valence.sources.lexicon import bounded_broadcast


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in exposing only the two settings the lookup reads."""

    def __init__(self, conf_value, context_value):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_value)


def test_shared_root_requires_a_configured_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_Session(None, None))


def test_shared_root_prefers_the_setting_and_work_dirs_are_fresh():
    session = _Session("hdfs://cluster/shared/", None)
    assert shared_root(session) == "hdfs://cluster/shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs://cluster/shared/"
    a, b = work_dir(session, "job"), work_dir(session, "job")
    assert a.startswith("hdfs://cluster/shared/valence/job/") and a != b


def _plan(df):
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_under_the_limit(spark):
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    hinted = big.join(bounded_broadcast(small, max_rows=100), "k")
    unhinted = big.join(bounded_broadcast(spark.range(0, 500).withColumnRenamed("id", "k"), max_rows=100), "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(unhinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
