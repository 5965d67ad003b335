"""Work folders live below the session's checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from daybook.session import checkpoint_root, parallelism, work_dir


def test_work_dirs_are_fresh_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/job-") and second.startswith(root.rstrip("/") + "/job-")


def test_parallelism_is_the_core_count(spark):
    assert parallelism(spark) == spark.sparkContext.defaultParallelism
