"""Session defaults that differ between one machine and a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shelterflow.session import checkpoint_root


def test_cluster_needs_a_shared_checkpoint_folder():
    unset = SimpleNamespace(get=lambda key, default: default)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: unset,
                              getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))
