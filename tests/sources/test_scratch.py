from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from clipyard.sources.files import OwnedFolder
from clipyard.sources.scratch import materialize, materialized_for, get_shared_folder
from tests.support import collect_sorted


def _input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_uses_session_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert collect_sorted(df) == [(0,), (1,), (2,)]
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in _input_paths(df)
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_materialized_for_deletes_files_on_exit(spark):
    with materialized_for(spark, spark.range(3)) as df:
        paths = _input_paths(df)
        assert df.count() == 3
    assert paths and not any(path.exists() for path in paths)


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
