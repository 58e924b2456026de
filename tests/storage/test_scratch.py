from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from claimloom.session import run_concurrently
from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
    scratch_space,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5 and all(
        path.startswith(root) for path in materialized_df.inputFiles()
    )


def test_scratch_space_cleans_up_only_its_own_folders(spark):
    files = HadoopFiles(spark)
    outer_folder = create_scratch_folder(spark, "outside")
    with pytest.raises(ZeroDivisionError), scratch_space(spark):
        inner_folders = run_concurrently(
            spark, lambda label: create_scratch_folder(spark, label), ["one", "two"]
        )
        assert all(map(files.exists, inner_folders))
        raise ZeroDivisionError
    assert files.exists(outer_folder) and not any(map(files.exists, inner_folders))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
