"""Where jobs write: the session's shared folder, or one private folder in local mode."""

import pytest

from sitelens import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None, app="app-1"):
        self.master = master
        self.checkpoint = checkpoint
        self.applicationId = app

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, master, conf=None, checkpoint=None, app="app-1"):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint, app)


def test_setting_wins():
    s = _Session("spark://cluster:7077", conf={"spark.checkpoint.dir": "hdfs://shared/ck/"})
    assert session.work_root(s) == "hdfs://shared/ck"


def test_context_checkpoint_is_used_next():
    s = _Session("yarn", checkpoint="s3a://bucket/ck")
    assert session.work_root(s) == "s3a://bucket/ck"


def test_cluster_without_a_setting_fails():
    with pytest.raises(RuntimeError):
        session.work_root(_Session("yarn"))


def test_local_session_gets_one_private_folder():
    s = _Session("local[2]", app="local-test-app")
    first = session.work_root(s)
    assert session.work_root(s) == first
    assert session.run_folder(s, "job").startswith(first + "/sitelens/job/")
