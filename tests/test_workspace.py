"""Test the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from orderlens import files
from orderlens.workspace import materialize, release, scratch_scope, shared_folder
from tests.support import list_scratch_folders


def session(master, warehouse_dir, **extra_conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": warehouse_dir, **extra_conf}
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_materialize_writes_to_shared_folder(spark):
    input_files = materialize(spark.range(3)).inputFiles()
    assert input_files and all(
        Path(shared_folder(spark)).name in path for path in input_files
    )


def test_cluster_with_local_warehouse_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session("yarn", "file:/warehouse"))
    configured_session = session(
        "yarn", "file:/warehouse", **{"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert shared_folder(configured_session) == "hdfs:///work"


@pytest.mark.parametrize(
    "master, warehouse", [("local[2]", "file:/w"), ("yarn", "hdfs:///w")]
)
def test_shared_folder_falls_back_to_accessible_warehouse(master, warehouse):
    assert shared_folder(session(master, warehouse)) == warehouse


def test_scratch_scope_removes_intermediates_and_keeps_result(spark):
    initial_folders = list_scratch_folders(spark)
    with scratch_scope(spark) as keep:
        with scratch_scope(spark) as keep_inner:
            inner_df = keep_inner(materialize(spark.range(5)).filter("id > 0"))
        assert materialize(inner_df) is inner_df
        result_df = keep(inner_df)
    assert (
        result_df.count() == 4
        and len(list_scratch_folders(spark) - initial_folders) == 1
    )
    release(result_df)
    assert list_scratch_folders(spark) == initial_folders


def test_unmanaged_folder_is_not_removed(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_managed_folder(spark, str(tmp_path))
    files.remove_managed_folder(spark, str(tmp_path))
    assert tmp_path.is_dir()
