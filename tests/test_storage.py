"""Tests for scratch directories and for distinguishing stored tables from incomplete writes."""

from types import SimpleNamespace

import pytest

from tallylake import storage


def test_has_table_is_false_for_incomplete_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    assert not storage.has_table(spark, str(tmp_path))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_create_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )
