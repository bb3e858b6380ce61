"""Where intermediate results may be kept."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from pitchside.llm.text import shared_folder


class _Context:
    """Stands in for the context of a session on ``master``."""

    def __init__(self, master: str):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder: str):
        self.folder = folder


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    session = lambda settings: SimpleNamespace(sparkContext=_Context(master), conf=settings)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session({}))
    assert shared_folder(session({"spark.checkpoint.dir": "hdfs:///shared"})) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["local", "local[8]", "local[*]"])
def test_one_machine_may_use_a_temporary_folder(master):
    assert "corpus-" in shared_folder(SimpleNamespace(sparkContext=_Context(master), conf={}))
