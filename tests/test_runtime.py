from types import SimpleNamespace

import pytest

from recoup.runtime import materialize, output_folder, run_concurrently, shared_folder
from recoup.sources.files import glob_paths


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_each_run_gets_unique_output_dir_under_shared_dir(spark):
    first_dir = output_folder(spark)
    second_dir = output_folder(spark)
    assert first_dir != second_dir and first_dir.startswith(shared_folder(spark))


def test_materialize_writes_checkpoint_files(spark):
    shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    files_before = glob_paths(spark, checkpoint_dir, "*/part-*")
    materialized_df = materialize(spark.range(5))
    assert set(glob_paths(spark, checkpoint_dir, "*/part-*")) - set(files_before)
    assert materialized_df.count() == 5


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
