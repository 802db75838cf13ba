"""Tests for the storage of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from blotter.files import HadoopFileSystem
from blotter.workspace import (
    materialize,
    get_shared_folder,
    create_temp_folder,
    temporary_scope,
)


def make_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    context = session.sparkContext
    context.master = master
    context.getCheckpointDir.side_effect = [None, "set by the library"]
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_scope_deletes_only_folders_created_inside_it(spark):
    outer = create_temp_folder(spark)
    with temporary_scope():
        inner = create_temp_folder(spark)
        assert Path(inner).exists()
    assert Path(outer).exists() and not Path(inner).exists()


def test_local_session_falls_back_to_default_checkpoint_dir():
    assert (
        get_shared_folder(make_session_without_shared_dir("local[2]"))
        == "set by the library"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_shared_dir(master))


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "manifest.json")
    fs = HadoopFileSystem(spark, path)
    fs.publish_text(path, "première")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "première"
