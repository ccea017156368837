from pathlib import Path
from types import SimpleNamespace

import pytest

from cabledger.workspace import new_scratch_path, scratch_folder, shared_folder, store
from tests.rows import settings


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession, since tests can't start a session on a real cluster."""
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs://shared/work/"))
        == "hdfs://shared/work"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_stub_session(master))


def test_scratch_folder_cleans_up_on_error_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
            with pytest.raises(ZeroDivisionError), scratch_folder(
                spark, "trial"
            ) as scratch_dir:
                assert Path(scratch_dir).parent == tmp_path
                assert store(spark.range(3), f"{scratch_dir}/rows").count() == 3
                raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["other"]
