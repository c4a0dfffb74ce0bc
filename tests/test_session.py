"""Where jobs put their intermediate folders."""

from __future__ import annotations

from tessera.session import checkpoint_root, new_work_dir, shuffle_partitions


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/tessera/job/") and b.startswith(root + "/tessera/job/")
    assert shuffle_partitions(spark) == int(spark.conf.get("spark.sql.shuffle.partitions"))
