"""Tests for checkpoint directories, scratch directories and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from cabcart.errors import CabcartError
from cabcart.session import run_concurrently
from cabcart.workspace import ScratchDir, materialize, shared_folder


def session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(CabcartError, match="spark.checkpoint.dir"):
        shared_folder(session_without_checkpoint_dir(master))


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "kept").write_text("")
    with pytest.raises(ZeroDivisionError), ScratchDir(
        spark, "work", str(tmp_path)
    ) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert Path(scratch.folder).is_dir()
        raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), range(10)) == list(
        range(10)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
