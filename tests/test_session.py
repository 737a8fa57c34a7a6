"""Work folders and per-stream settings."""

from __future__ import annotations

from tierbook.session import checkpoint_root, fresh_folder
from tierbook.streaming.settings import SHUFFLE_PARTITIONS, stream_partitions


def test_fresh_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = fresh_folder(spark, "report"), fresh_folder(spark, "report")
    assert a != b
    assert a.startswith(root + "/") and b.startswith(root + "/")


def test_stream_partitions_apply_only_inside_the_block(spark):
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    with stream_partitions(spark, 3):
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "3"
    assert spark.conf.get(SHUFFLE_PARTITIONS) == before
    with stream_partitions(spark, None):
        assert spark.conf.get(SHUFFLE_PARTITIONS) == str(spark.sparkContext.defaultParallelism)
    assert spark.conf.get(SHUFFLE_PARTITIONS) == before
